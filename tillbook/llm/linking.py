"""Link similar members within groups of any size, without materializing all pairs.

Each group is hash-partitioned into blocks of bounded size, and its lowest id, the pivot, is replicated to
every block. A task compares the members of a block and returns a spanning forest. Members connected to
the pivot are thereby connected across all blocks, so a huge group of true duplicates takes linear work.
Only the remaining, unmatched members are probed against the other blocks. Connectivity is preserved:
any two members that are never compared are both connected to the pivot.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import mix64, run_offsets
from tillbook.llm.tasks import Batches, map_batches, rebatch_by_key
from tillbook.operators import skew
from tillbook.operators.components import connected_components
from tillbook.operators.skew import Lookup, spread
from tillbook.scratch import create_scratch_table

# Target block size, by member count and by total weight.
BLOCK_MEMBERS = 2000
BLOCK_WEIGHT = 600_000

_BATCHES_PER_CONTRACTION = 50

# Takes member payloads and two slices into them; returns a boolean matrix of similar pairs between the slices.
SimilarityPredicate = Callable[[pa.Array, slice, slice], np.ndarray]


def link_within_groups(
    members: DataFrame, payloads: DataFrame, similar: SimilarityPredicate
) -> DataFrame:
    """Return edges (`a`, `b`) with the same connected components as the `similar` pairs within each group.

    `members` has `group`, `id` and `weight` (a member's memory cost); `payloads` has `id` and `payload`.
    """
    sizes = members.groupBy("group").agg(
        F.count("*").alias("size"), _blocks("blocks"), F.min("id").alias("pivot")
    )
    enriched = (
        Lookup(sizes.filter("size > 1").drop("size"), ["group"])
        .join(members)
        .join(payloads, "id")
    )
    block_id = F.expr(
        "explode(IF(id = pivot, sequence(0L, blocks - 1), array(pmod(xxhash64(id), blocks))))"
    )
    tiles = enriched.withColumn("block", block_id).withColumn(
        "tile", F.xxhash64("group", "block")
    )
    forests = create_scratch_table(
        _assign_tile_roots(
            tiles.withColumn("visitor", F.lit(None).cast("boolean")), similar
        )
    )

    targets = forests.filter("blocks > 1 AND id != pivot")
    unmatched = targets.filter("root != pivot")
    probe_block_counts = Lookup(
        unmatched.groupBy("group").agg(_blocks("parties")), ["group"]
    )
    if probe_block_counts.row_count:
        probes = (
            probe_block_counts.join(unmatched)
            .join(payloads, "id")
            .withColumn("visitor", F.lit(True))
        )
        probes = probes.withColumn("party", F.expr("pmod(xxhash64(id, 1), parties)"))
        probes = probes.withColumn(
            "block", F.expr("explode(array_remove(sequence(0L, blocks - 1), block))")
        )
        targets = (
            probe_block_counts.join(targets)
            .join(payloads, "id")
            .withColumn("visitor", F.lit(False))
        )
        targets = targets.withColumn(
            "party", F.expr("explode(sequence(0L, parties - 1))")
        )
        tiles = probes.unionByName(targets).withColumn(
            "tile", F.xxhash64("group", "block", "party")
        )
        cross_block_roots = _assign_tile_roots(
            tiles.select("tile", "visitor", "id", "payload"), similar
        )
        forests = forests.select("id", "root").unionByName(cross_block_roots)
    return forests.filter("id != root").selectExpr("root AS a", "id AS b").distinct()


def find_components(edges: DataFrame) -> DataFrame:
    """Return each `id` in `edges` with its `group`, a representative id of its connected component.

    Each task contracts the edges in its partition, so stars and chains of duplicates collapse in one
    or two passes. Any partitioning works, so the edges are coalesced rather than shuffled, and the
    number of tasks shrinks with the number of edges.
    """

    def contract(remaining_edges: DataFrame, salt: int) -> DataFrame:
        coalesced = remaining_edges.coalesce(
            remaining_edges.count() // skew.ROWS_PER_TASK + 1
        )
        local_roots = map_batches(
            coalesced, partial(_contract_edges, salt), "node long, root long, rank long"
        )
        return local_roots.groupBy("node").agg(
            F.min_by("root", "rank").alias("component")
        )

    return connected_components(edges, contract).selectExpr(
        "node AS id", "component AS group"
    )


def min_component_labels(
    num_nodes: int, one: np.ndarray, other: np.ndarray
) -> np.ndarray:
    """Label each node with the lowest node in its connected component, given edges from `one` to `other`."""
    roots = np.arange(num_nodes)
    while len(one):
        np.minimum.at(roots, np.maximum(one, other), np.minimum(one, other))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        one, other = roots[one], roots[other]
        unmerged = one != other
        one, other = one[unmerged], other[unmerged]
    return roots


def _blocks(name: str) -> Column:
    num_blocks = F.ceil(
        F.greatest(F.count("*") / BLOCK_MEMBERS, F.sum("weight") / BLOCK_WEIGHT)
    )
    return F.least(num_blocks, F.count("*")).alias(name)


def _assign_tile_roots(tiles: DataFrame, similar: SimilarityPredicate) -> DataFrame:
    """Assign each row the `root` of its connected component within its `tile`.

    If `visitor` is null, all pairs of rows are compared and the root is the lowest id. Otherwise,
    probe rows (`visitor` is true) are compared with target rows (`visitor` is false).
    """
    schema = f"{tiles.drop('tile', 'visitor', 'payload').schema.toDDL()}, root long"
    sorted_tiles = spread(tiles, "tile").sortWithinPartitions("tile", "visitor", "id")
    return map_batches(sorted_tiles, partial(_connect_tiles, similar), schema)


def _connect_tiles(similar: SimilarityPredicate, batches: Batches) -> Batches:
    for batch in rebatch_by_key(batches, "tile"):
        offsets = run_offsets(batch["tile"].to_numpy())
        payloads = batch["payload"]
        roots = np.arange(len(batch))
        is_cross_block = batch["visitor"].null_count == 0
        for start, stop in zip(offsets.tolist(), offsets[1:].tolist()):
            left = right = slice(0, stop - start)
            if is_cross_block:
                num_targets = (
                    stop - start - pc.sum(batch["visitor"][start:stop]).as_py()
                )
                left = slice(0, num_targets)
                right = slice(num_targets, stop - start)
            adjacency = similar(payloads[start:stop], left, right)
            roots[start:stop] = start + _find_roots(
                adjacency, right.start, stop - start
            )
        yield batch.drop_columns(["tile", "visitor", "payload"]).append_column(
            "root", batch["id"].take(roots)
        )


def _find_roots(
    adjacency: np.ndarray, column_offset: int, num_nodes: int
) -> np.ndarray:
    """Run `min_component_labels` on an adjacency matrix in row chunks, skipping already connected pairs."""
    roots = np.arange(num_nodes)
    for start in range(0, len(adjacency), 64):
        chunk = adjacency[start : start + 64]
        row_roots = roots[start : start + len(chunk)]
        column_roots = roots[column_offset:]
        rows, columns = np.nonzero(chunk & (row_roots[:, None] != column_roots))
        roots = min_component_labels(num_nodes, row_roots[rows], column_roots[columns])[
            roots
        ]
    return roots


def _contract_edges(salt: int, batches: Batches) -> Batches:
    batches = iter(batches)
    while chunk := list(islice(batches, _BATCHES_PER_CONTRACTION)):
        nodes = np.concatenate(
            [batch[column].to_numpy() for column in ("a", "b") for batch in chunk]
        )
        salted_hashes = mix64(mix64(nodes.view(np.uint64)) + np.uint64(salt)).view(
            np.int64
        )
        ranks, first_indices, inverse = np.unique(
            salted_hashes, return_index=True, return_inverse=True
        )
        roots = min_component_labels(len(ranks), *np.split(inverse, 2))
        yield pa.record_batch(
            {
                "node": nodes[first_indices],
                "root": nodes[first_indices[roots]],
                "rank": ranks[roots],
            }
        )
