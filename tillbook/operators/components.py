"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each iteration rehashes the nodes and assigns every node to the lowest-hash node among itself and its
neighbours. The graph then contracts to the edges between those groups, losing a constant fraction of its
nodes, so a chain of any length takes a logarithmic number of iterations, each cheaper than the last.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.skew import Lookup
from tillbook.scratch import create_scratch_table


def _assign_first_neighbour(links: DataFrame, salt: int) -> DataFrame:
    neighbours = links.selectExpr(
        "stack(4, a, a, a, b, b, a, b, b) AS (node, neighbour)"
    )
    representative = F.min_by("neighbour", F.xxhash64("neighbour", F.lit(salt)))
    return neighbours.groupBy("node").agg(representative.alias("component"))


def connected_components(
    links: DataFrame,
    contract: Callable[[DataFrame, int], DataFrame] = _assign_first_neighbour,
) -> DataFrame:
    """Label each `node` with a representative of its `component`, given undirected `links` between `a` and `b`.

    `contract` runs one iteration: given the edges and the iteration number, it returns each `node` with
    the node it is merged into, as `component`.
    """
    mappings: list[Lookup] = []
    links = create_scratch_table(links)
    while not mappings or not links.isEmpty():
        mapping = Lookup(contract(links, len(mappings)), ["node"])
        mappings.append(mapping)
        contracted_links = _relabel(_relabel(links, "a", mapping), "b", mapping).filter(
            "a != b"
        )
        links = create_scratch_table(
            contracted_links.selectExpr(
                "least(a, b) AS a", "greatest(a, b) AS b"
            ).distinct()
        )

    # Propagate the final component labels from the smallest graph back to the original nodes.
    resolved = mappings.pop()
    for previous_mapping in reversed(mappings):
        resolved = Lookup(
            _relabel(previous_mapping.frame, "component", resolved),
            ["node"],
            previous_mapping.row_count,
        )
    return resolved.frame


def _relabel(df: DataFrame, column: str, mapping: Lookup) -> DataFrame:
    """Replace each node in `column` with its component from `mapping`, leaving unmatched nodes unchanged."""
    labelled = mapping.renamed(node=column, component="_label").join(df, "left")
    return labelled.withColumn(column, F.coalesce("_label", column)).select(*df.columns)
