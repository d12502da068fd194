"""Machine learning jobs on purchase data. Prediction jobs also publish metrics for the holdout period."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillbook.models import client_outlook, demand, lifetime, offers, segments, unusual
from tillbook.params import DateLike, parse_date
from tillbook.plans.defaults import YEAR_END, open_store
from tillbook.sources.tables import read_purchases

log = logging.getLogger(__name__)


def cluster_clients(
    spark: SparkSession, data_dir: str, *, segment_count: int = 5
) -> DataFrame:
    """Cluster clients into segments by recency, frequency and monetary value."""
    return segments.cluster_clients(read_purchases(spark, data_dir), segment_count)


def flag_unusual_clients(
    spark: SparkSession, data_dir: str, *, threshold: float = 5.0
) -> DataFrame:
    """Flag accounts whose behavior is anomalous for a single shopper and report the reasons."""
    return unusual.flag_clients(read_purchases(spark, data_dir), threshold)


def predict_churn(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: DateLike = YEAR_END,
    days: int = 90,
    store: str | None = None,
) -> DataFrame:
    """Predict which clients will make no purchases within `days` days after the cutoff."""
    predictor = client_outlook.ClientOutlook(
        read_purchases(spark, data_dir), parse_date(cutoff, "cutoff"), days
    )
    return _publish(store, "churn", predictor.churn(), client_outlook.churn_quality)


def predict_client_revenue(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: DateLike = YEAR_END,
    days: int = 90,
    store: str | None = None,
) -> DataFrame:
    """Predict each client's spend within `days` days after the cutoff."""
    predictor = client_outlook.ClientOutlook(
        read_purchases(spark, data_dir), parse_date(cutoff, "cutoff"), days
    )
    return _publish(
        store, "client_revenue", predictor.revenue(), client_outlook.revenue_quality
    )


def forecast_product_demand(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: DateLike = "2024-03-03",
    weeks: int = 4,
    store: str | None = None,
) -> DataFrame:
    """Forecast weekly quantity per product for `weeks` weeks after the cutoff."""
    forecasts_df = demand.forecast(
        read_purchases(spark, data_dir), parse_date(cutoff, "cutoff"), weeks
    )
    return _publish(
        store, "demand_forecast", forecasts_df, demand.forecast_quality
    ).drop("last_quantity")


def recommend_products(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: DateLike = YEAR_END,
    offer_count: int = 10,
    reach: int = 4,
    store: str | None = None,
) -> DataFrame:
    """Recommend products that each client had not purchased as of the cutoff.

    Products are related if they are at most `reach` positions apart in a client's sequence of first purchases.
    """
    purchases_df = read_purchases(spark, data_dir)
    cutoff_date = parse_date(cutoff, "cutoff")
    offers_df = offers.recommend(purchases_df, cutoff_date, offer_count, reach)
    return _publish(
        store,
        "offers",
        offers_df,
        lambda df: offers.evaluate_offers(df, purchases_df, cutoff_date),
    )


def fit_discount_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model quantity per purchase as a function of discount depth for each product."""
    return demand.discount_response(read_purchases(spark, data_dir))


def recency_chain_value(
    spark: SparkSession, data_dir: str, *, months: int = 12
) -> DataFrame:
    """Project each client's future revenue using a Markov chain over activity states."""
    return lifetime.predict_markov_ltv(read_purchases(spark, data_dir), months)


def project_cohort_ltv(
    spark: SparkSession, data_dir: str, *, months: int = 36
) -> DataFrame:
    """Fit a revenue decay curve over cohort age and project each cohort's LTV."""
    return lifetime.project_cohorts(read_purchases(spark, data_dir), months)


def _publish(
    store: str | None,
    name: str,
    predictions_df: DataFrame,
    evaluate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Publish `predictions_df` and its single-row metrics table in one transaction, then log the metrics."""
    target = open_store(predictions_df.sparkSession, store)
    with target.transaction():
        stored_df = target.replace(name, predictions_df)
        metrics_df = target.replace(f"{name}_quality", evaluate(stored_df))
    if log.isEnabledFor(logging.INFO):
        log.info(
            "Quality of %s on the later period: %s", name, metrics_df.first().asDict()
        )
    return stored_df
