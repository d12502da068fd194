"""Frequent itemset mining with exact support counts.

Itemsets are extended one item at a time, and infrequent ones are pruned. Small baskets keep their
remaining items in an array. Large baskets are reduced using the prefix filter from set-similarity joins
(Chaudhuri, Ganti and Kaushik, 2006): with a minimum support of t baskets, each item is excluded from its
t - 1 largest. An itemset that occurs in t baskets is still generated from the smallest of them, and the
candidates are then checked against the excluded baskets. A single order containing the whole catalogue
therefore generates no candidate pairs, but still counts towards support.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.operators.baskets import Baskets, BasketBlocks, explode_next_item
from tillbook.operators.skew import Lookup
from tillbook.scratch import checkpoint, create_scratch_table


def find_frequent_itemsets(
    baskets: Baskets, min_baskets: int, most_items: int | None = None
) -> DataFrame:
    """Find all itemsets of two or more items that occur in at least `min_baskets` baskets.

    Returns each itemset's sorted `items` and its support count, `baskets`.
    """
    if min_baskets < 1:
        raise ValueError("a frequent set must lie in at least one basket")
    large_baskets = (
        None if baskets.large is None else _LargeBaskets(baskets.large, min_baskets)
    )
    keys = ["item_1"]
    small_occurrences = explode_next_item(
        baskets.small.filter("size(items) > 1"), keys[0]
    )
    levels = []
    while True:
        keys = [*keys, f"item_{len(keys) + 1}"]
        small_occurrences = explode_next_item(small_occurrences, keys[-1])
        counts = (
            _add_up(small_occurrences, keys)
            if large_baskets is None
            else large_baskets.count_with(small_occurrences, keys)
        )
        frequent = Lookup(counts.filter(F.col("count") >= min_baskets), keys)
        levels.append(
            frequent.frame.select(
                F.array(*keys).alias("items"), F.col("count").alias("baskets")
            )
        )
        # A frequent itemset of size k + 1 requires k + 1 frequent subsets of size k.
        if len(keys) == most_items or frequent.row_count <= len(keys):
            return reduce(DataFrame.union, levels)
        small_occurrences = create_scratch_table(
            frequent.join(small_occurrences.filter("size(items) > 0"), "left_semi")
        )
        if large_baskets is not None:
            large_baskets.keep(frequent)


def _add_up(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).agg(F.sum("count").alias("count"))


class _LargeBaskets:
    """Tracks occurrences of the current itemsets in large baskets, and the lines excluded by the prefix filter."""

    def __init__(self, lines: DataFrame, min_baskets: int) -> None:
        size_rank = F.row_number().over(
            Window.partitionBy("item").orderBy(F.desc("size"), "basket")
        )
        excluded_lines = lines.withColumn("place", size_rank).filter(
            F.col("place") < min_baskets
        )
        self._resting = Lookup(excluded_lines.select("item", "basket"), ["item"])
        self._lines = Lookup(lines.select("basket", "item"), ["basket", "item"])
        self._blocks = BasketBlocks(
            lines.join(self._resting.frame, ["basket", "item"], "left_anti")
        )
        self._occurrences = self._blocks.lines.withColumnRenamed("item", "item_1")

    def count_with(
        self, small_occurrences: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Extend the itemsets by the last of `keys` and count each candidate's support across all baskets.

        Candidates come from both the large baskets and `small_occurrences`.
        """
        self._occurrences = self._blocks.pair(self._occurrences, keys[-1]).filter(
            f"{keys[-1]} > {keys[-2]}"
        )
        candidates = small_occurrences.select(*keys, "count").union(
            self._occurrences.select(*keys, F.lit(1))
        )
        candidates = checkpoint(_add_up(candidates, keys))

        exploded_items = F.explode(F.array(*keys)).alias("item")
        baskets_to_check = checkpoint(
            self._resting.join(candidates.select(*keys, exploded_items))
            .select(*keys, "basket")
            .distinct()
        )
        match_counts = (
            self._lines.join(baskets_to_check.select("*", exploded_items), "left_semi")
            .groupBy(*keys, "basket")
            .count()
        )
        excluded_occurrences = match_counts.filter(F.col("count") == len(keys)).select(
            *keys, F.lit(1)
        )
        return _add_up(candidates.union(excluded_occurrences), keys)

    def keep(self, frequent: Lookup) -> None:
        """Keep only the occurrences of the `frequent` itemsets."""
        self._occurrences = create_scratch_table(
            frequent.join(self._occurrences, "left_semi")
        )
