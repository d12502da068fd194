"""Joins and row expansion that keep partitions balanced under data skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.scratch import checkpoint, checkpoint_with_metrics

# Maximum number of rows to broadcast. These tables have a few numbers or short labels per row,
# so this amounts to tens of megabytes.
BROADCAST_ROWS = 500_000

# Target maximum number of rows per task for a single key.
ROWS_PER_TASK = 200_000

# Approximate maximum number of rows that a task should generate. They fit in a few hundred megabytes.
EXPANDED_ROWS_PER_TASK = 2_000_000

# Hot keys are detected by sampling. Only the `_MAX_HOT_KEYS` most frequent are salted.
_SAMPLE_FRACTION = 0.01
_MAX_HOT_KEYS = 100_000

# Maximum salts per shuffle partition. More would barely improve a key's distribution.
_SALTS_PER_PARTITION = 16

# Number of 64-bit words and of keys per Bloom filter row. The false positive rate is under 1%.
_FILTER_WORDS = 4
_KEYS_PER_FILTER_ROW = 16

# Maximum number of copies that one row represents during the sort, which bounds range partition skew.
_COPIES_PER_ROW = 128


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def spread(
    df: DataFrame, *keys: str | Column, row_count: int | None = None
) -> DataFrame:
    """Hash-partition rows across all shuffle partitions, or only as many as `row_count` requires.

    The partition count is explicit so that adaptive query execution (AQE) doesn't coalesce small
    partitions just before a step that expands their rows.
    """
    num_partitions = shuffle_partitions(df)
    if row_count is not None:
        num_partitions = min(num_partitions, row_count // ROWS_PER_TASK + 1)
    return df.repartition(num_partitions, *keys)


def estimate_task_count(df: DataFrame, expanded_rows: int) -> int:
    """Estimate the tasks needed to expand `df` to `expanded_rows` rows while keeping task size bounded."""
    return max(
        df.sparkSession.sparkContext.defaultParallelism,
        expanded_rows // EXPANDED_ROWS_PER_TASK + 1,
    )


def ensure_parallelism(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan ahead of expensive per-row work if it has too few splits to keep all cores busy."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores, key) if df.rdd.getNumPartitions() * 2 <= cores else df


class Lookup:
    """A lookup table with few rows per join key, for joining to a large and possibly skewed table.

    A small lookup is broadcast to avoid shuffling the large side. Above `BROADCAST_ROWS` both sides
    are shuffled: each hot key is salted across as many tasks as it needs, and only that key's lookup
    rows are replicated to those tasks.
    """

    def __init__(
        self, df: DataFrame, keys: Sequence[str], row_count: int | None = None
    ) -> None:
        """Checkpoint and count `df`, unless the caller provides an upper bound as `row_count`."""
        if row_count is None:
            df, metrics = checkpoint_with_metrics(df, rows=F.count("*"))
            row_count = metrics["rows"]
        self.frame = df
        self.keys = list(keys)
        self.row_count = row_count

    def renamed(self, **names: str) -> Lookup:
        """Return a lookup with columns, including join keys, renamed by `old_name="new_name"` arguments."""
        renamed_df = self.frame.toDF(
            *(names.get(column, column) for column in self.frame.columns)
        )
        return Lookup(
            renamed_df, [names.get(key, key) for key in self.keys], self.row_count
        )

    def join(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Join the lookup to `rows`; `how` is inner, left, left_semi or left_anti."""
        if self.row_count <= BROADCAST_ROWS:
            return rows.join(F.broadcast(self.frame), self.keys, how)
        return self.join_salted(rows, how)

    def join_unskewed(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Join without hot key detection, for `rows` that also have few rows per key."""
        return rows.join(
            F.broadcast(self.frame) if self.row_count <= BROADCAST_ROWS else self.frame,
            self.keys,
            how,
        )

    def join_sparse(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Like `join_unskewed`, for a low match rate. Only rows that pass the Bloom filter in `sift` are shuffled."""
        if self.row_count <= BROADCAST_ROWS:
            return self.join_unskewed(rows, how)
        candidates, unmatched = self.sift(rows)
        joined = self.join_unskewed(candidates, how)
        return (
            joined.unionByName(unmatched, allowMissingColumns=True)
            if how in ("left", "left_anti")
            else joined
        )

    def sift(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `rows` into possible matches and definite non-matches without shuffling them.

        A Bloom filter of the join keys is broadcast as a table. Its size is capped at `BROADCAST_ROWS`,
        so the false positive rate rises above roughly ten million keys.
        """
        num_blocks = min(self.row_count // _KEYS_PER_FILTER_ROW, BROADCAST_ROWS) or 1
        key_hash = F.xxhash64(
            *(F.col(key).cast(self.frame.schema[key].dataType) for key in self.keys)
        )
        block = F.pmod(F.shiftright(key_hash, 6 * _FILTER_WORDS), num_blocks)
        shifts = (
            F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
            for i in range(_FILTER_WORDS)
        )
        masks = [
            F.call_function("shiftleft", F.lit(1).cast("long"), shift)
            for shift in shifts
        ]
        bloom_df = self.frame.groupBy(block.alias("_place")).agg(
            F.array(*map(F.bit_or, masks)).alias("_words")
        )
        joined = rows.withColumn("_place", block).join(
            F.broadcast(checkpoint(bloom_df)), "_place", "left"
        )
        may_match = F.least(
            *(
                F.col("_words")[i].bitwiseAND(mask).eqNullSafe(mask)
                for i, mask in enumerate(masks)
            )
        )
        return joined.filter(may_match).select(*rows.columns), joined.filter(
            ~may_match
        ).select(*rows.columns)

    def join_salted(
        self, rows: DataFrame, how: str = "inner", tasks: int | None = None
    ) -> DataFrame:
        """Shuffle-join with salted hot keys. Spark chooses the number of `tasks` unless it is given.

        The salt is a hash of the whole row, so it is deterministic across task retries. Identical rows
        get the same salt, so inputs that may have many duplicates should include an ID column.
        """
        hot_keys = F.broadcast(self._hot_keys(rows))
        n_salts = F.coalesce("_salts", F.lit(1))
        salted = rows.join(hot_keys, self.keys, "left").withColumn(
            "_salt", F.pmod(F.xxhash64(*rows.columns), n_salts)
        )
        replicated = self.frame.join(hot_keys, self.keys, "left").withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
        )
        if tasks:
            salted, replicated = (
                side.repartition(tasks, *self.keys, "_salt")
                for side in (salted, replicated)
            )
        return (
            salted.drop("_salts")
            .join(replicated.drop("_salts"), [*self.keys, "_salt"], how)
            .drop("_salt")
        )

    def _hot_keys(self, rows: DataFrame) -> DataFrame:
        """Return the number of salts for each hot key. Sampling affects only partitioning, not the join result."""
        counts = (
            rows.select(*self.keys)
            .sample(_SAMPLE_FRACTION, seed=0)
            .groupBy(*self.keys)
            .count()
        )
        tasks = F.ceil(F.col("count") / (_SAMPLE_FRACTION * ROWS_PER_TASK))
        n_salts = F.least(
            tasks, F.lit(_SALTS_PER_PARTITION * shuffle_partitions(rows))
        ).alias("_salts")
        hot_keys = counts.select(*self.keys, n_salts).filter("_salts > 1")
        return checkpoint(hot_keys.orderBy(F.desc("_salts")).limit(_MAX_HOT_KEYS))


def replicate_rows(df: DataFrame, count_col: str, number: str) -> DataFrame:
    """Repeat each row `count_col` times (must be at least 1), numbering the copies from 1 in column `number`.

    Large counts are split into chunks first, so that different tasks can explode them.
    """
    chunks = df.withColumn(
        "_first", F.expr(f"explode(sequence(1L, {count_col}, {ROWS_PER_TASK}L))")
    )
    copy_numbers = F.expr(
        f"explode(sequence(_first, least(_first + {ROWS_PER_TASK - 1}, {count_col})))"
    )
    return (
        spread(chunks, *chunks.columns).withColumn(number, copy_numbers).drop("_first")
    )


def repeat_in_order(df: DataFrame, count_col: str, order: Sequence[str]) -> DataFrame:
    """Sort by `order` and repeat each row `count_col` times (must be at least 1).

    Large counts are split into batches before the sort, so that a row's copies span several tasks.
    Splitting in two stages keeps the exploded arrays small.
    """
    chunks = df.withColumn(
        "_first", F.expr(f"explode(sequence(1L, {count_col}, {ROWS_PER_TASK}L))")
    )
    end = f"least(_first + {ROWS_PER_TASK - 1}, {count_col})"
    batches = chunks.withColumn(
        "_bundle", F.expr(f"explode(sequence(_first, {end}, {_COPIES_PER_ROW}L))")
    )
    batches = batches.withColumn(
        count_col, F.expr(f"INT(least({end} - _bundle + 1, {_COPIES_PER_ROW}))")
    ).drop("_first")
    sorted_df = batches.repartitionByRange(
        shuffle_partitions(df), *order, "_bundle"
    ).sortWithinPartitions(*order)
    return sorted_df.withColumn(
        "_bundle", F.expr(f"explode(array_repeat(0, {count_col}))")
    ).drop(count_col, "_bundle")
