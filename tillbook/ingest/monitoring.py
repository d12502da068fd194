"""Data quality reports for the source data and the loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook import schema
from tillbook.functions.calendar import purchase_date, purchase_month
from tillbook.functions.checks import failed_checks
from tillbook.functions.money import amount_sum, money_or_zero, money_sum, share
from tillbook.ingest.records import valid_purchases, validate
from tillbook.operators.skew import Lookup

# Conditions that don't violate table constraints, but that report users should know about.
WARNING_CHECKS = {
    "unknown_gender": "(gender IN ('M', 'm', 'F', 'f')) IS NOT TRUE",
    "unknown_discount": "discount_per_item IS NULL",
    "unknown_load_time": "created_at IS NULL",
    "loaded_before_purchase": "created_at < purchase_datetime",
    "paid_above_list_price": "total_price > price_per_item * quantity",
    "given_away": "total_price = 0",
}


def outcome_counts(raw_records: DataFrame) -> DataFrame:
    """Count the records read, accepted and rejected per request date, with a breakdown by rejection reason."""
    reasons = F.when(F.col("accepted"), F.array()).otherwise(
        failed_checks(schema.RECORD_CHECKS)
    )
    validation_counts = (
        validate(raw_records)
        .groupBy("request_date", "accepted", reasons.alias("reasons"))
        .count()
    )
    outcomes = validation_counts.selectExpr(
        "*",
        "explode(concat(array('read', 'accepted', 'rejected'), reasons)) AS outcome",
    )
    matches_outcome = "outcome != IF(accepted, 'rejected', 'accepted')"
    counts = outcomes.groupBy("request_date", "outcome").agg(
        F.expr(f"sum(IF({matches_outcome}, count, 0)) AS record_count")
    )
    read_count = F.max("record_count").over(Window.partitionBy("request_date"))
    return counts.withColumn("share", share("record_count", read_count))


def profile_fields(raw_records: DataFrame) -> DataFrame:
    """Profile each raw field by month: null, blank and distinct counts, maximum length and most frequent value."""
    field_values = raw_records.withColumn("month", F.trunc("request_date", "month"))
    field_values = field_values.unpivot(
        "month", list(schema.RECORD_FIELDS), "field", "text"
    )
    counts = field_values.groupBy("month", "field", "text").count()
    return counts.groupBy("month", "field").agg(
        F.sum("count").alias("record_count"),
        F.expr("sum(IF(text IS NULL, count, 0))").alias("null_count"),
        F.expr("sum(IF(trim(text) = '', count, 0))").alias("blank_count"),
        F.count("text").alias("distinct_count"),
        F.max(F.length("text")).alias("max_length"),
        F.expr(
            "min_by(text, struct(-count, text)) FILTER (WHERE text IS NOT NULL)"
        ).alias("top_value"),
        F.expr("max(IF(text IS NULL, 0, count))").alias("top_count"),
    )


def reconcile(source: DataFrame, stored: DataFrame) -> DataFrame:
    """Compare source and stored purchases by date and product to detect missing or duplicate rows."""

    def tag_origin(purchases: DataFrame, is_source: bool) -> DataFrame:
        day = purchase_date().alias("purchase_date")
        return purchases.select(
            day, "product_id", "total_price", F.lit(is_source).alias("is_source")
        )

    combined = tag_origin(source, True).union(tag_origin(stored, False))
    totals = combined.groupBy("purchase_date", "product_id").agg(
        F.expr("count_if(is_source)").alias("source_rows"),
        F.expr("count_if(NOT is_source)").alias("stored_rows"),
        money_or_zero(F.expr("sum(total_price) FILTER (WHERE is_source)")).alias(
            "source_revenue"
        ),
        money_or_zero(F.expr("sum(total_price) FILTER (WHERE NOT is_source)")).alias(
            "stored_revenue"
        ),
    )
    status = """CASE WHEN stored_rows = 0 THEN 'only_source'
                     WHEN source_rows = 0 THEN 'only_store'
                     WHEN source_rows = stored_rows AND source_revenue = stored_revenue THEN 'equal'
                     ELSE 'different' END"""
    return totals.withColumn("status", F.expr(status))


def profile_load_delays(purchases: DataFrame) -> DataFrame:
    """Return the distribution of load delays in days per purchase month, with the cumulative share loaded."""
    delay = F.datediff(F.to_date("created_at"), purchase_date())
    delays = (
        purchases.filter("created_at IS NOT NULL")
        .groupBy(purchase_month().alias("month"), delay.alias("delay_days"))
        .agg(
            F.count("*").alias("row_count"), amount_sum("total_price").alias("revenue")
        )
    )
    month_window = Window.partitionBy("month")
    total_rows = F.sum("row_count")
    return delays.withColumn(
        "loaded_share",
        share(
            total_rows.over(month_window.orderBy("delay_days")),
            total_rows.over(month_window),
        ),
    )


def audit_table(purchases: DataFrame) -> DataFrame:
    """Count the rows flagged by each check per purchase month, since Parquet doesn't enforce constraints.

    Table constraints and the ID uniqueness check have severity 'error'; `WARNING_CHECKS` have 'notice'.
    """
    duplicate_ids = (
        purchases.groupBy("id")
        .agg((F.count("*") > 1).alias("id_repeats"))
        .filter("id_repeats")
    )
    checks = {**schema.ROW_CHECKS, "repeated_id": "id_repeats", **WARNING_CHECKS}
    flagged_counts = [
        F.expr(f"count_if({condition}) AS {name}") for name, condition in checks.items()
    ]
    joined = Lookup(duplicate_ids, ["id"]).join(purchases, "left")
    monthly_counts = joined.groupBy(purchase_month().alias("month")).agg(
        F.count("*").alias("checked_rows"), *flagged_counts
    )
    check_results = monthly_counts.unpivot(
        ["month", "checked_rows"], list(checks), "check_name", "flagged_rows"
    )
    severity = F.when(
        F.col("check_name").isin(list(WARNING_CHECKS)), "notice"
    ).otherwise("error")
    return check_results.select(
        "month",
        "check_name",
        severity.alias("severity"),
        "checked_rows",
        "flagged_rows",
    )


def refetch_changes(raw_records: DataFrame) -> DataFrame:
    """Count the valid purchases kept, dropped and added between each refetched day's first and latest fetch.

    Identical purchases are counted individually, not deduplicated. A modified purchase counts as
    one dropped row and one added row.
    """
    fetch_bounds = raw_records.groupBy("request_date").agg(
        F.min("fetched_at").alias("first_fetch"),
        F.max("fetched_at").alias("latest_fetch"),
    )
    refetched_days = Lookup(
        fetch_bounds.filter("first_fetch < latest_fetch"), ["request_date"]
    )
    purchases = valid_purchases(
        refetched_days.join(raw_records).filter(
            "fetched_at IN (first_fetch, latest_fetch)"
        )
    )
    purchase_counts = purchases.groupBy(
        "request_date", *schema.PURCHASE_VALUE_COLUMNS
    ).agg(
        F.expr("count_if(fetched_at = first_fetch)").alias("before"),
        F.expr("count_if(fetched_at = latest_fetch)").alias("after"),
    )
    changes = purchase_counts.groupBy("request_date").agg(
        F.expr("sum(least(before, after))").alias("kept_rows"),
        F.expr("sum(greatest(before - after, 0))").alias("dropped_rows"),
        F.expr("sum(greatest(after - before, 0))").alias("added_rows"),
        money_sum(F.expr("(after - before) * total_price")).alias("revenue_change"),
    )
    return refetched_days.frame.join(changes, "request_date", "left").fillna(0)


def find_duplicate_loads(purchases: DataFrame) -> DataFrame:
    """Return the load dates that introduced duplicate purchases, with the resulting revenue overstatement.

    Among rows that match on all eight value columns, the one with the lowest ID is the original and
    the rest are duplicates. Rows without a load time are grouped under a null `load_date`.
    """
    value_columns = list(schema.PURCHASE_VALUE_COLUMNS)
    purchase_counts = purchases.groupBy(
        *value_columns, F.to_date("created_at").alias("load_date")
    ).agg(F.count("*").alias("row_count"), F.min("id").alias("id"))
    # Each window partition has at most one row per load date, regardless of the number of duplicates.
    contains_original = F.col("id") == F.min("id").over(
        Window.partitionBy(*value_columns)
    )
    purchase_counts = purchase_counts.withColumn(
        "copies", F.col("row_count") - contains_original.cast("long")
    )
    duplicate_date = F.when(F.col("copies") > 0, purchase_date())
    loads = purchase_counts.groupBy("load_date").agg(
        F.sum("row_count").alias("loaded_rows"),
        F.sum("copies").alias("copy_rows"),
        money_sum(F.expr("copies * total_price")).alias("copy_revenue"),
        F.min(duplicate_date).alias("first_doubled_date"),
        F.max(duplicate_date).alias("last_doubled_date"),
    )
    return loads.filter("copy_rows > 0").withColumn(
        "copy_share", share("copy_rows", "loaded_rows")
    )
