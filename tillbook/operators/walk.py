"""PageRank on the item co-occurrence graph, where an edge's weight is the number of shared baskets.

Item pairs are materialized only for small baskets. For a large basket, scores propagate in two hops,
from its items to the basket and back, which gives the same result at a cost linear in basket size.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators import skew
from tillbook.operators.baskets import Baskets, explode_next_item
from tillbook.operators.partners import partner_counts
from tillbook.operators.skew import Lookup, spread
from tillbook.scratch import checkpoint_with_metrics

MAX_ITERATIONS = 500


def compute_pagerank(
    baskets: Baskets, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Return each `item` with its degree (`partners`) and PageRank `score`, within a relative `tolerance`.

    Scores are proportional to the solution of x = 1 + damping * (inflow from neighbours). The inverse
    of the system matrix is non-negative, so the maximum residual bounds the relative error of every x.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    pairs = (
        explode_next_item(explode_next_item(baskets.small, "a"), "b")
        .groupBy("a", "b")
        .agg(F.sum("count").alias("count"))
    )
    pairs, pair_metrics = checkpoint_with_metrics(pairs, edges=F.count("*") * 2)
    edges = pairs.selectExpr("stack(2, a, b, b, a) AS (item, partner)", "count")
    items = (
        baskets.items().join(partner_counts(baskets, edges), "item", "left").fillna(0)
    )
    shards = F.greatest(F.ceil(F.col("partners") / skew.ROWS_PER_TASK), F.lit(1)).alias(
        "shards"
    )
    items, item_metrics = checkpoint_with_metrics(
        items.select("item", "partners", "weight", shards), rows=F.count("*")
    )

    # Partition the edges once, sharding high-degree items, so that iterations don't reshuffle them.
    edges = Lookup(items.select("item", "shards"), ["item"], item_metrics["rows"]).join(
        edges
    )
    edges = edges.withColumn("shard", F.pmod(F.xxhash64("partner"), "shards")).drop(
        "shards"
    )
    edges = (
        spread(edges, "item", "shard", row_count=pair_metrics["edges"])
        .sortWithinPartitions("item", "shard")
        .persist()
    )

    def apply_matrix(state: DataFrame) -> DataFrame:
        return _with_matvec_product(
            state,
            _compute_inflows(state, item_metrics["rows"], edges, baskets),
            damping,
        )

    try:
        # Normalizing by the total can double the error.
        solution, total = _solve_conjugate_gradient(
            items, apply_matrix, largest_residual=0.4 * tolerance
        )
    finally:
        edges.unpersist()
    return solution.select("item", "partners", (F.col("x") / total).alias("score"))


def _solve_conjugate_gradient(
    items: DataFrame,
    apply_matrix: Callable[[DataFrame], DataFrame],
    largest_residual: float,
) -> tuple[DataFrame, float | None]:
    """Return `items` with the solution column `x`, along with the sum of `x`.

    Edge weights are symmetric, so the conjugate gradient method applies and converges much faster
    than power iteration. In this variant (Chronopoulos and Gear, 1989) all inner products are
    collected while the checkpoint is written, so each iteration takes a single pass.
    """
    state = items.selectExpr(
        "*", "0D AS x", "1D AS residual", "0D AS direction", "0D AS effect"
    )
    prev_norm_sq = alpha = math.inf
    for _ in range(MAX_ITERATIONS):
        state, metrics = checkpoint_with_metrics(
            apply_matrix(state),
            size=F.expr("sum(residual * residual / greatest(weight, 1))"),
            energy=F.expr("sum(residual * image / greatest(weight, 1))"),
            worst=F.expr("coalesce(max(abs(residual)), 0)"),
            total=F.sum("x"),
        )
        if metrics["worst"] <= largest_residual:
            return state, metrics["total"]
        beta = metrics["size"] / prev_norm_sq
        prev_norm_sq = metrics["size"]
        alpha = 1 / (metrics["energy"] / metrics["size"] - beta / alpha)
        # `beta` weights the previous search direction; `effect` is the matrix times the new direction.
        direction = f"(residual + direction * {beta!r}D)"
        effect = f"(image + effect * {beta!r}D)"
        state = state.selectExpr(
            *items.columns,
            f"x + {direction} * {alpha!r}D AS x",
            f"residual - {effect} * {alpha!r}D AS residual",
            f"{direction} AS direction",
            f"{effect} AS effect",
        )
    raise RuntimeError(f"the walk did not settle within {MAX_ITERATIONS} steps")


def _compute_inflows(
    state: DataFrame, item_count: int, edges: DataFrame, baskets: Baskets
) -> DataFrame:
    """Distribute each item's residual to its neighbours by edge weight, returning (`item`, `inflow`) rows."""
    sources = state.filter("weight > 0").selectExpr(
        "item", "shards", "residual / weight AS portion"
    )
    sharded = sources.withColumn("shard", F.expr("explode(sequence(0L, shards - 1))"))
    inflows = edges.join(sharded, ["item", "shard"]).selectExpr(
        "partner AS item", "portion * count AS inflow"
    )
    if baskets.large is None:
        return inflows
    lines = Lookup(sources, ["item"], item_count).join(baskets.large)
    basket_totals = Lookup(
        lines.groupBy("basket").agg(F.sum("portion").alias("pool")),
        ["basket"],
        baskets.large_count,
    )
    basket_inflows = basket_totals.join(baskets.large).select("item", "pool")
    return inflows.union(basket_inflows).union(lines.selectExpr("item", "-portion"))


def _with_matvec_product(
    state: DataFrame, inflows: DataFrame, damping: float
) -> DataFrame:
    """Add `image`, the system matrix times the residual. Inflows are summed and merged in a single shuffle."""
    state_cols = [
        F.expr(f"max({name}) AS {name}") for name in state.columns if name != "item"
    ]
    matvec = F.expr(f"max(residual) - {damping}D * coalesce(sum(inflow), 0) AS image")
    return (
        state.unionByName(inflows, allowMissingColumns=True)
        .groupBy("item")
        .agg(*state_cols, matvec)
    )
