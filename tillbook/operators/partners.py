"""Count each item's distinct co-occurring items (partners) without enumerating pairs in large baskets.

Items in large baskets are indexed, and each large basket is encoded as a bitmap split into blocks. An item's
partners in large baskets are the union of its baskets' bitmaps. Items in exactly the same large baskets form
an equivalence class (`kind`), keyed by a 128-bit hash of those baskets, and the union is computed once per class.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.baskets import Baskets
from tillbook.operators.running import running_totals
from tillbook.operators.skew import Lookup, spread
from tillbook.scratch import checkpoint

_BITMAP_COLUMNS = [f"word_{index}" for index in range(8)]
_BLOCK_BITS = 64 * len(_BITMAP_COLUMNS)

# Approximate number of blocks per stripe. Joining by stripe distributes a very large basket across tasks.
_STRIPE_BLOCKS = 64


def partner_counts(baskets: Baskets, edges: DataFrame) -> DataFrame:
    """Count the distinct `partners` of each `item`, given the `edges` (`item`, `partner`) from small baskets."""
    if baskets.large is None:
        return edges.groupBy("item").agg(F.count("*").alias("partners"))
    bit_positions = _assign_bit_positions(baskets.large)
    bitmaps = _build_partner_bitmaps(checkpoint(bit_positions.join(baskets.large)))
    bit_count_sql = " + ".join(f"bit_count({word})" for word in _BITMAP_COLUMNS)
    counts_by_kind = Lookup(
        bitmaps.frame.groupBy("kind").agg(
            F.expr(f"sum({bit_count_sql}) - 1 AS partners")
        ),
        ["kind"],
    )
    large_counts = counts_by_kind.join(bit_positions.frame).select("item", "partners")

    edges_with_kind = bit_positions.join(edges, "left").select(
        "item", "partner", "kind"
    )
    edges_with_bitmaps = bitmaps.join(
        bit_positions.renamed(item="partner", kind="partner_kind").join(
            edges_with_kind, "left"
        ),
        "left",
    )
    small_only_edges = edges_with_bitmaps.filter(
        f"coalesce(bit_get(array({', '.join(_BITMAP_COLUMNS)})[INT(bit div 64)], bit % 64), 0) = 0"
    )
    combined_counts = large_counts.union(small_only_edges.select("item", F.lit(1)))
    return combined_counts.groupBy("item").agg(F.sum("partners").alias("partners"))


def _assign_bit_positions(lines: DataFrame) -> Lookup:
    """Assign each item a `kind`, `block` and `bit`. Items in a basket get nearby indices, to use fewer blocks."""
    hash_halves = [
        F.bit_xor(F.xxhash64(F.lit(half), "basket")).alias(half)
        for half in ("high", "low")
    ]
    item_signatures = lines.groupBy("item").agg(
        F.struct(*hash_halves).alias("kind"), F.min(F.xxhash64("basket")).alias("home")
    )
    indexed, _ = running_totals(
        item_signatures, ["home", "kind", "item"], {"number": F.lit(1)}
    )
    position_exprs = (
        f"number div {_BLOCK_BITS} AS block",
        f"INT(number % {_BLOCK_BITS}) AS bit",
    )
    return Lookup(indexed.selectExpr("item", "kind", *position_exprs), ["item"])


def _build_partner_bitmaps(lines: DataFrame) -> Lookup:
    """Build a bitmap per `kind` and `block` of the items that share a basket with that kind."""
    word_exprs = (
        F.expr(f"bit_or(IF(bit div 64 = {index}, shiftleft(1L, bit), 0)) AS {word}")
        for index, word in enumerate(_BITMAP_COLUMNS)
    )
    blocks = checkpoint(lines.groupBy("basket", "block").agg(*word_exprs))
    stripe_counts = Lookup(
        blocks.groupBy("basket").agg(
            F.ceil(F.count("*") / _STRIPE_BLOCKS).alias("stripes")
        ),
        ["basket"],
    )
    blocks = (
        stripe_counts.join(blocks)
        .withColumn("stripe", F.pmod(F.xxhash64("block"), "stripes"))
        .drop("stripes")
    )

    memberships = spread(
        stripe_counts.join(lines.select("basket", "kind").distinct()), "kind"
    )
    memberships = memberships.withColumn(
        "stripe", F.expr("explode(sequence(0L, stripes - 1))")
    )
    joined = Lookup(blocks, ["basket", "stripe"]).join(memberships)
    return Lookup(
        joined.groupBy("kind", "block").agg(
            *(F.bit_or(word).alias(word) for word in _BITMAP_COLUMNS)
        ),
        ["kind", "block"],
    )
