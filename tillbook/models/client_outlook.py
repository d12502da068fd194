"""Per-client churn and revenue predictions for the days after a cutoff.

Both models are trained on a historical snapshot. Features are computed as of one horizon before
the cutoff, and labels cover the period from then up to the cutoff. The fitted model is then
applied to the features as of the cutoff, so later data cannot leak into a prediction.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.analytics.activity import orders
from tillbook.functions.money import MONEY
from tillbook.params import Period
from tillbook.scratch import checkpoint_with_metrics

# Prior weight, in orders, used to shrink a client's average order value towards the mean across clients.
_PRIOR_ORDERS = 2


def _aggregate_snapshot(name: str, age_sql: str, horizon: int) -> Column:
    """Aggregate a client's orders into metrics as of a snapshot date and outcomes over the next horizon.

    `age_sql` is a SQL expression for the number of days from an order to the snapshot date.
    """
    history_filter = f"FILTER (WHERE {age_sql} >= 0)"
    recent_filter = f"FILTER (WHERE {age_sql} BETWEEN 0 AND {horizon - 1})"
    future_filter = f"FILTER (WHERE {age_sql} BETWEEN -{horizon} AND -1)"
    return F.expr(
        f"""struct(min({age_sql}) {history_filter} AS recency,
                   max({age_sql}) {history_filter} AS tenure,
                   count(*) {history_filter} AS orders,
                   DOUBLE(sum(revenue) {history_filter}) AS revenue,
                   count(*) {recent_filter} AS recent_orders,
                   CAST(coalesce(sum(revenue) {recent_filter}, 0) AS {MONEY}) AS recent_revenue,
                   count(*) {future_filter} AS coming_orders,
                   CAST(coalesce(sum(revenue) {future_filter}, 0) AS {MONEY}) AS coming_revenue) AS {name}"""
    )


def _features(snapshot: str, horizon: int) -> list[str]:
    return [
        f"sqrt({snapshot}.recency)",
        f"log1p({snapshot}.tenure)",
        f"ln({snapshot}.orders)",
        # Log odds of an order on a recent day.
        f"ln(({snapshot}.recent_orders + 1D) / ({horizon} - {snapshot}.recent_orders + 1D))",
        # Expected number of orders since the client's last one, at their historical order rate.
        f"{snapshot}.recency * {snapshot}.orders / ({snapshot}.tenure + {horizon})",
    ]


class ClientOutlook:
    """Predictions for clients seen by `cutoff`, from snapshots at the cutoff (`now`) and a horizon earlier (`past`)."""

    def __init__(self, purchases: DataFrame, cutoff: date, horizon: int = 90) -> None:
        if horizon < 1:
            raise ValueError("the horizon must be at least one day")
        self._horizon = horizon
        client_orders = orders(
            Period.until(cutoff + timedelta(horizon)).filter(purchases)
        )
        client_orders = client_orders.withColumn(
            "age", F.datediff(F.lit(cutoff), "day")
        )
        now = _aggregate_snapshot("now", "age", horizon)
        past = _aggregate_snapshot("past", f"age - {horizon}", horizon)
        clients = client_orders.groupBy("client_id").agg(now, past)
        self._clients, metrics = checkpoint_with_metrics(
            clients.filter("now.orders > 0"),
            order_value=F.expr("avg(now.revenue / now.orders)"),
        )
        self._usual_order_value = metrics["order_value"] or 0.0

    def churn(self) -> DataFrame:
        """Return each client's probability of making no purchase within the horizon, with the actual outcome."""
        return self._clients.select(
            "client_id",
            F.col("now.recency").alias("recency_days"),
            self._learn_share("DOUBLE(past.coming_orders = 0)").alias(
                "churn_probability"
            ),
            F.expr("now.coming_orders = 0").alias("churned"),
        )

    def revenue(self) -> DataFrame:
        """Return each client's predicted revenue within the horizon, with their previous and actual revenue.

        The model predicts the fraction of days with an order. This target is bounded, so one very large
        account cannot dominate the fit. Predicted order days are multiplied by the client's own order value.
        """
        order_days = (
            self._learn_share(f"past.coming_orders / {self._horizon}") * self._horizon
        )
        order_value = (
            F.col("now.revenue") + _PRIOR_ORDERS * self._usual_order_value
        ) / (F.col("now.orders") + _PRIOR_ORDERS)
        return self._clients.select(
            "client_id",
            F.col("now.recent_revenue").alias("previous_revenue"),
            F.round(order_days * order_value, 2).alias("predicted_revenue"),
            F.col("now.coming_revenue").alias("actual_revenue"),
        )

    def _learn_share(self, label_sql: str) -> Column:
        """Fit a logistic model to `label_sql`, a value in [0, 1], and return its prediction for the `now` snapshot.

        If the label is constant, that value is the prediction. With no training rows, the prediction is 0.5.
        """
        past_features = F.array(*map(F.expr, _features("past", self._horizon)))
        training_data = self._clients.filter("past.orders > 0")
        training_data = training_data.select(
            array_to_vector(past_features).alias("features"),
            F.expr(label_sql).alias("label"),
        )
        label_mean, has_variance = training_data.selectExpr(
            "avg(label)", "min(label) < max(label)"
        ).first()
        if not has_variance:
            return F.lit(0.5 if label_mean is None else label_mean)
        model = GeneralizedLinearRegression(
            family="binomial", regParam=1e-3, tol=1e-4
        ).fit(training_data)
        terms = [
            f"{weight:.9e}D * {x}"
            for weight, x in zip(model.coefficients, _features("now", self._horizon))
        ]
        return F.expr(f"1 / (1 + exp(-({model.intercept:.9e}D + {' + '.join(terms)})))")


def churn_quality(predictions: DataFrame) -> DataFrame:
    """Return one row with the Brier score and ROC AUC, and their constant and recency-only baselines."""

    def compute_roc_auc(score_col: str) -> Column:
        scored = predictions.selectExpr(
            f"DOUBLE({score_col}) AS rawPrediction", "DOUBLE(churned) AS label"
        )
        return F.lit(BinaryClassificationEvaluator(numBins=0).evaluate(scored))

    has_both_classes = F.expr("bool_or(churned) AND NOT bool_and(churned)")
    return predictions.agg(
        F.count("*").alias("clients"),
        F.expr("avg(pow(churn_probability - INT(churned), 2))").alias("squared_error"),
        F.expr("var_pop(INT(churned))").alias("constant_squared_error"),
        F.when(has_both_classes, compute_roc_auc("churn_probability")).alias(
            "roc_area"
        ),
        F.when(has_both_classes, compute_roc_auc("recency_days")).alias(
            "recency_roc_area"
        ),
    )


def revenue_quality(predictions: DataFrame) -> DataFrame:
    """Return one row with the MAE, its previous-revenue baseline, and the ratio of predicted to actual totals."""
    return predictions.selectExpr(
        "count(*) AS clients",
        "avg(abs(predicted_revenue - actual_revenue)) AS absolute_error",
        "avg(DOUBLE(abs(previous_revenue - actual_revenue))) AS naive_absolute_error",
        "try_divide(sum(predicted_revenue), sum(actual_revenue)) AS total_ratio",
    )
