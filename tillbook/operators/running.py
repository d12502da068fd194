"""Global running totals without moving the whole table to a single partition."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from tillbook.functions.money import share
from tillbook.operators.skew import Lookup
from tillbook.scratch import checkpoint


def running_totals(
    df: DataFrame, order_by: Sequence[Column | str], amounts: Mapping[str, Column]
) -> tuple[DataFrame, dict[str, Any]]:
    """Return `df` with an inclusive running total for each amount, along with the grand totals.

    Rows are range-partitioned by `order_by`, which must be unique. A window sums within each partition,
    and the total of the preceding partitions is added as a literal offset. Range boundaries are sampled
    and could change on recomputation, so the partitioned data is checkpointed.
    The grand totals include the row count under the key "rows".
    """
    partitioned_df = checkpoint(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
    sums = [F.sum(amount).alias(name) for name, amount in amounts.items()]
    subtotals_df = partitioned_df.groupBy("_range").agg(
        F.count("*").alias("rows"), *sums
    )
    subtotals = subtotals_df.collect()
    num_partitions = max((row["_range"] + 1 for row in subtotals), default=0)

    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    columns = {}
    totals = {"rows": sum(row["rows"] for row in subtotals)}
    for name, amount in amounts.items():
        partition_sums = {row["_range"]: row[name] for row in subtotals}
        offsets = list(
            accumulate(
                (partition_sums.get(index) or 0 for index in range(num_partitions)),
                initial=0,
            )
        )
        offset = _array_literal(offsets, subtotals_df.schema[name].dataType)[
            F.col("_range")
        ]
        columns[name] = offset + F.sum(amount).over(window)
        totals[name] = offsets[-1]
    return partitioned_df.withColumns(columns).drop("_range"), totals


def with_cumulative_share(
    df: DataFrame, value_col: str, share_col: str, rank: str | None = None
) -> DataFrame:
    """Add `share_col`, the cumulative share of `value_col` in descending order, including ties.

    The share is null if the total is 0. If `rank` is given, that column is set to 1 plus the number of
    rows with a higher value. Rows are grouped by value first, so each set of ties is summed only once.
    """
    values_df = df.groupBy(value_col).agg(
        F.count("*").alias("_ties"), F.sum(value_col).alias("_amount")
    )
    amounts = {"_held": F.col("_amount"), "_holders": F.col("_ties")}
    values_df, totals = running_totals(values_df, [F.desc(value_col)], amounts)
    columns = [share("_held", F.lit(totals["_held"])).alias(share_col)]
    if rank:
        columns.append(F.expr("_holders - _ties + 1").alias(rank))
    return Lookup(
        values_df.select(value_col, *columns), [value_col], totals["rows"]
    ).join(df)


def _array_literal(numbers: Sequence[Any], element_type: DataType) -> Column:
    """Build a constant array from one string literal. `lit` would need an expression and a JVM call per element."""
    return F.split(F.lit(",".join(map(str, numbers))), ",").cast(
        ArrayType(element_type)
    )
