"""Anomaly detection for accounts that don't behave like a single shopper, such as shared or wholesale ones.

There are no labels, so the baseline is estimated from all clients using quantiles, which are robust
to outliers. An account is flagged when one of its behaviour features is far above the typical range,
and that feature is reported so that the flag can be reviewed manually.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.calendar import purchase_date
from tillbook.functions.money import amount_sum, money_sum
from tillbook.operators.skew import Lookup
from tillbook.scratch import checkpoint

# SQL expressions for each feature's value (always at least 1) and its observation count.
BEHAVIOUR_FEATURES = {
    "checkouts_per_day": ("checkouts / order_days", "order_days"),
    "gender_mix": (
        "coalesce(try_divide(male + female, greatest(male, female)), 1)",
        "male + female",
    ),
    "items_per_row": ("exp(log_items / row_count)", "checkouts"),
    "rows_per_checkout": ("row_count / checkouts", "checkouts"),
}

# A feature with this many observations gets half weight, to limit the effect of a single unusual purchase.
SHRINKAGE_PRIOR_COUNT = 5

# Lower bound on a feature's log-scale spread, for features that are nearly constant across clients.
MIN_SPREAD = 0.1

# The z-score of a normal distribution's 90th percentile.
_NORMAL_P90 = 1.2816
_QUANTILE_ERROR = 0.001


def flag_clients(purchases: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Return each client's features, `anomaly_score` and `is_unusual` flag, with the triggering feature as `reason`.

    The score is the highest robust z-score among the client's log-transformed features, each shrunk
    towards zero when it has few observations. `items_per_row` is a geometric mean, and `gender_mix`
    ranges from 1 for a single gender to 2 for an even split.
    """
    feature_exprs = {
        name: F.expr(value_sql) for name, (value_sql, _) in BEHAVIOUR_FEATURES.items()
    }
    client_features = checkpoint(
        _aggregate_client_counts(purchases).withColumns(feature_exprs)
    )
    feature_quantiles = client_features.approxQuantile(
        list(BEHAVIOUR_FEATURES), [0.5, 0.9], _QUANTILE_ERROR
    )
    scores = []
    for (name, (_, count_sql)), quantiles in zip(
        BEHAVIOUR_FEATURES.items(), feature_quantiles, strict=True
    ):
        median, p90 = quantiles or (1.0, 1.0)
        spread = max(math.log(p90 / median) / _NORMAL_P90, MIN_SPREAD)
        shrinkage_factor = F.expr(
            f"({count_sql}) / ({count_sql} + {SHRINKAGE_PRIOR_COUNT})"
        )
        score = F.ln(F.col(name) / median) / spread * shrinkage_factor
        scores.append(F.struct(score.alias("score"), F.lit(name).alias("habit")))

    is_unusual = F.col("worst.score") > threshold
    return client_features.withColumn("worst", F.greatest(*scores)).select(
        "client_id",
        "row_count",
        "order_days",
        "revenue",
        *BEHAVIOUR_FEATURES,
        F.col("worst.score").alias("anomaly_score"),
        is_unusual.alias("is_unusual"),
        F.when(is_unusual, F.col("worst.habit")).alias("reason"),
    )


def exclude_flagged_clients(purchases: DataFrame, flags: DataFrame) -> DataFrame:
    """Filter out purchases by clients flagged by `flag_clients`, in preparation for RFM or LTV analysis."""
    return Lookup(flags.filter("is_unusual").select("client_id"), ["client_id"]).join(
        purchases, "left_anti"
    )


def _aggregate_client_counts(purchases: DataFrame) -> DataFrame:
    """Aggregate the per-client counts used by `BEHAVIOUR_FEATURES`. Genders are counted per checkout."""
    checkouts = purchases.groupBy("client_id", "purchase_datetime").agg(
        F.count("*").alias("row_count"),
        F.sum(F.ln("quantity")).alias("log_items"),
        F.expr("max(IF(gender IN ('M', 'm'), 1, 0))").alias("male"),
        F.expr("max(IF(gender IN ('F', 'f'), 1, 0))").alias("female"),
        amount_sum("total_price").alias("revenue"),
    )
    return checkouts.groupBy("client_id").agg(
        F.count("*").alias("checkouts"),
        F.count_distinct(purchase_date()).alias("order_days"),
        *(
            F.sum(name).alias(name)
            for name in ("row_count", "log_items", "male", "female")
        ),
        money_sum("revenue").alias("revenue"),
    )
