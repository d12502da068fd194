"""Item baskets, split by size so that pair explosion in one very large basket cannot overload a job."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.skew import Lookup, spread
from tillbook.scratch import checkpoint, checkpoint_with_metrics

# Maximum number of lines in a small basket. Each is stored as a single array, and this limit bounds
# the pairs per item, so the cost of processing small baskets is linear in their line count.
SMALL_BASKET = 64


class Baskets:
    """The distinct items in `lines`, grouped into baskets by `basket_keys`.

    `small` has one row per distinct sorted `items` array, with the `count` of matching small baskets. `large`
    has one row per `basket` and `item`, with the basket's `size`; it is None if there are no large baskets.
    """

    def __init__(self, lines: DataFrame, basket_keys: Sequence[str], item: str) -> None:
        oversized = Lookup(
            lines.groupBy(*basket_keys)
            .count()
            .filter(F.col("count") > SMALL_BASKET)
            .drop("count"),
            basket_keys,
        )
        self.large_count: int = oversized.row_count
        self.large: DataFrame | None = None
        if self.large_count:
            large_lines = (
                oversized.join(lines, "left_semi")
                .select(*basket_keys, F.col(item).alias("item"))
                .distinct()
            )
            large_lines = checkpoint(
                large_lines.select(F.struct(*basket_keys).alias("basket"), "item")
            )
            sizes = large_lines.groupBy("basket").agg(F.count("*").alias("size"))
            self.large = checkpoint(
                Lookup(sizes, ["basket"], self.large_count).join(large_lines)
            )
            lines = oversized.join(lines, "left_anti")
        small_baskets = lines.groupBy(*basket_keys).agg(
            F.sort_array(F.collect_set(item)).alias("items")
        )
        self.small, metrics = checkpoint_with_metrics(
            small_baskets.groupBy("items").count(), baskets=F.sum("count")
        )
        self.count: int = (metrics["baskets"] or 0) + self.large_count

    def items(self) -> DataFrame:
        """Return each `item` with its count of `baskets` and its `weight`, the total number of other items in them."""
        lines = self.small.selectExpr(
            "explode(items) AS item", "BIGINT(size(items)) AS size", "count"
        )
        if self.large is not None:
            lines = lines.union(self.large.select("item", "size", F.lit(1)))
        return lines.groupBy("item").agg(
            F.sum("count").alias("baskets"), F.expr("sum((size - 1) * count) AS weight")
        )


def explode_next_item(rows: DataFrame, name: str) -> DataFrame:
    """Explode `items` into column `name`, keeping only the subsequent elements in each row's `items`."""
    exploded = rows.selectExpr("*", f"posexplode(items) AS (_index, {name})")
    return exploded.withColumn(
        "items", F.expr("slice(items, _index + 2, size(items))")
    ).drop("_index")


class BasketBlocks:
    """Lines of large baskets, hash-partitioned into blocks about the size of a small basket.

    Rows are joined to a basket block by block, which distributes the work across all tasks.
    """

    def __init__(self, lines: DataFrame) -> None:
        lines = checkpoint(lines.select("basket", "item"))
        block_counts = lines.groupBy("basket").agg(
            F.ceil(F.count("*") / SMALL_BASKET).alias("blocks")
        )
        self.lines = Lookup(block_counts, ["basket"]).join(lines)
        block = F.pmod(F.xxhash64("item"), "blocks").alias("block")
        self._blocks = checkpoint(
            self.lines.groupBy("basket", block).agg(
                F.collect_list("item").alias("_items")
            )
        )

    def pair(self, rows: DataFrame, name: str) -> DataFrame:
        """Pair each row with every item in its basket, as column `name`. `rows` must derive from `lines`."""
        rows = spread(
            rows.withColumn("block", F.expr("explode(sequence(0L, blocks - 1))")),
            "basket",
            "block",
        )
        paired = rows.join(self._blocks, ["basket", "block"]).withColumn(
            name, F.explode("_items")
        )
        return paired.drop("block", "_items")
