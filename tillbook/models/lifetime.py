"""Lifetime value (LTV) projections by client and by cohort."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.analytics.activity import client_months
from tillbook.analytics.cohorts import build_cohort_triangle
from tillbook.functions.calendar import month_number
from tillbook.functions.money import share
from tillbook.scratch import checkpoint_with_metrics

# A client's monthly Markov state: months since the last purchase (idle) and active months so far (depth).
MAX_IDLE = 6
MAX_DEPTH = 3
_STATE_COUNT = (MAX_IDLE + 1) * MAX_DEPTH


def _state_index_sql(idle: str, depth: str) -> str:
    """Build SQL for the zero-based index of a state."""
    return f"least({idle}, {MAX_IDLE}) * {MAX_DEPTH} + least({depth}, {MAX_DEPTH}) - 1"


def predict_markov_ltv(purchases: DataFrame, months: int = 12) -> DataFrame:
    """Return each client's state in the latest month and their expected revenue over the next `months`.

    Transition probabilities and mean revenue per state are estimated across all clients. Idle months
    are never materialised per client: an active month and the gap after it determine all transitions
    up to the next active month, so gaps are aggregated first and only those aggregates are exploded.
    """
    if months < 1:
        raise ValueError("a projection must cover at least one month")
    client_window = Window.partitionBy("client_id").orderBy("month")
    active_months = client_months(purchases).withColumn("month", month_number("month"))
    active_months = active_months.select(
        "client_id",
        "month",
        "revenue",
        F.least(F.row_number().over(client_window), F.lit(MAX_DEPTH)).alias("depth"),
        F.lead("month").over(client_window).alias("next_month"),
    )
    active_months, metrics = checkpoint_with_metrics(
        active_months, last=F.expr("coalesce(max(month), 0)")
    )

    gaps = active_months.groupBy(
        "depth",
        F.isnotnull("next_month").alias("returns"),
        F.expr(f"coalesce(next_month - 1, {metrics['last']}) - month").alias("pause"),
    ).agg(F.count("*").alias("clients"), F.sum("revenue").alias("revenue"))
    transitions = gaps.selectExpr("*", "explode(sequence(0, pause)) AS idle").groupBy(
        F.expr(f"{_state_index_sql('idle', 'depth')} AS state"),
        F.expr(
            f"""CASE WHEN idle < pause THEN {_state_index_sql("idle + 1", "depth")}
                     WHEN returns THEN {_state_index_sql("0", "depth + 1")} END AS next_state"""
        ),
    )
    transitions = transitions.agg(
        F.sum("clients"), F.expr("DOUBLE(sum(IF(idle = 0, revenue, 0)))")
    )
    state_values = _state_values(transitions.collect(), months)

    current_states = active_months.filter("next_month IS NULL").withColumn(
        "idle", F.expr(f"least({metrics['last']} - month, {MAX_IDLE})")
    )
    expected_revenue = F.lit(state_values)[F.expr(_state_index_sql("idle", "depth"))]
    return current_states.select(
        "client_id", "idle", "depth", expected_revenue.alias("expected_revenue")
    )


def _state_values(
    transitions: list[tuple[int, int | None, int, float]], months: int
) -> list[float]:
    """Compute each state's expected revenue from (state, next state, client-months, revenue) rows."""
    counts = np.zeros((_STATE_COUNT, _STATE_COUNT))
    visits = np.zeros(_STATE_COUNT)
    total_revenue = np.zeros(_STATE_COUNT)
    for state, next_state, client_count, revenue in transitions:
        visits[state] += client_count
        total_revenue[state] += revenue
        if next_state is not None:
            counts[state, next_state] = client_count
    has_no_outgoing = counts.sum(axis=1) == 0
    counts += np.diag(has_no_outgoing)
    transition_matrix = counts / counts.sum(axis=1, keepdims=True)
    rewards = total_revenue / np.maximum(visits, 1)
    values = np.zeros(_STATE_COUNT)
    for _ in range(months):
        values = transition_matrix @ (rewards + values)
    return values.tolist()


def project_cohorts(purchases: DataFrame, months: int = 36) -> DataFrame:
    """Return each cohort's revenue per client, both observed and projected to an age of `months`.

    A single power law of cohort age is fitted across all cohorts; `decay` is its exponent. The
    projection is null if there are fewer than two distinct ages to fit.
    """
    if months < 1:
        raise ValueError("a projection must cover at least one month")
    triangle = build_cohort_triangle(client_months(purchases)).withColumn(
        "value", share("revenue", "cohort_size")
    )
    # ln(0) is null, which excludes the first month and zero-revenue months from the fit.
    y, x = F.ln("value"), F.ln("month_offset")
    valid_log_age = F.when(y.isNotNull(), x)
    triangle, fit = checkpoint_with_metrics(
        triangle,
        decay=F.regr_slope(y, x),
        level=F.regr_intercept(y, x),
        sound=F.min(valid_log_age) < F.max(valid_log_age),
    )
    decay = F.lit(fit["decay"] if fit["sound"] else None).cast("double")
    cohorts = triangle.filter(F.col("month_offset") < months).groupBy(
        "cohort", "cohort_size"
    )
    cohorts = cohorts.agg(
        F.count("*").cast("int").alias("observed_months"),
        F.sum("value").alias("observed_ltv"),
    )
    future_ages = F.expr(
        f"filter(sequence(0, {months - 1}), age -> age >= observed_months)"
    )
    future_decay_sum = F.aggregate(
        future_ages, decay * 0, lambda acc, age: acc + F.pow(age, decay)
    )
    projected_ltv = (
        F.col("observed_ltv") + F.exp(F.lit(fit["level"])) * future_decay_sum
    )
    return cohorts.withColumns({"projected_ltv": projected_ltv, "decay": decay})
