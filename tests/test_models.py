"""Test that models outperform a naive baseline on an out-of-time holdout period."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal, run_query
from tests.rows import frame, make_purchase
from tillbook.models import segments, unusual
from tillbook.models.client_outlook import ClientOutlook
from tillbook.models.offers import recommend
from tillbook.plans import learning
from tillbook.sources.store import TableStore
from tillbook.sources.tables import read_purchases


def to_float_pandas(df):
    return pd.DataFrame(df.collect(), columns=df.columns, dtype=float)


def roc_auc(scores, labels):
    positives = labels.sum()
    rank_sum = scores.rank()[labels == 1].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )


def test_churn_model_beats_constant_baseline_and_matches_recency_auc(
    spark, sample_dir, store_dir
):
    clients = to_float_pandas(
        learning.predict_churn(spark, sample_dir, store=store_dir)
    )
    brier_score = ((clients.churn_probability - clients.churned) ** 2).mean()
    auc, recency_auc = (
        roc_auc(clients[name], clients.churned)
        for name in ("churn_probability", "recency_days")
    )
    assert brier_score <= 0.8 * clients.churned.var(ddof=0)
    assert auc >= recency_auc - 0.02
    metrics_df = TableStore(spark, store_dir).read("churn_quality")
    assert_rows_equal(
        metrics_df,
        [(len(clients), brier_score, clients.churned.var(ddof=0), auc, recency_auc)],
    )


def test_revenue_model_beats_previous_period_baseline(spark, sample_dir):
    clients = to_float_pandas(learning.predict_client_revenue(spark, sample_dir))
    mae = (
        clients[["predicted_revenue", "previous_revenue"]]
        .sub(clients.actual_revenue, axis=0)
        .abs()
        .mean()
    )
    assert mae.predicted_revenue < mae.previous_revenue
    assert clients.predicted_revenue.sum() == pytest.approx(
        clients.actual_revenue.sum(), rel=0.3
    )


def test_predictions_include_ground_truth(spark, odd_dir):
    _, ground_truth = run_query(
        odd_dir,
        """SELECT client_id, min(age) FILTER (age >= 0), count(*) FILTER (age BETWEEN -90 AND -1) = 0,
                  sum(if(age BETWEEN 0 AND 89, total_price, 0)), sum(if(age BETWEEN -90 AND -1, total_price, 0))
           FROM (SELECT *, DATE '2023-12-31' - purchase_datetime::DATE AS age FROM purchases)
           GROUP BY 1 HAVING max(age) >= 0""",
    )
    predictions_df = learning.predict_churn(spark, odd_dir).join(
        learning.predict_client_revenue(spark, odd_dir), "client_id"
    )
    valid_df = predictions_df.where(
        "churn_probability BETWEEN 0 AND 1 AND predicted_revenue BETWEEN 0 AND 1e12"
    )
    assert_rows_equal(
        valid_df.drop("churn_probability", "predicted_revenue"), ground_truth
    )


def test_demand_forecast_beats_previous_week_baseline(spark, sample_dir):
    _, weeks = run_query(
        sample_dir,
        """SELECT product_id, monday::DATE,
                  sum(if(week = monday, quantity, 0)), sum(if(week = '2024-02-26', quantity, 0))
           FROM (SELECT *, date_trunc('week', purchase_datetime) AS week,
                        unnest(generate_series(DATE '2024-03-04', DATE '2024-03-25', INTERVAL 7 DAY)) AS monday
                 FROM purchases)
           GROUP BY 1, 2 HAVING min(week) < '2024-03-04' ORDER BY 1, 2""",
    )
    forecasts = sorted(learning.forecast_product_demand(spark, sample_dir).collect())
    assert [(*row[:2], row.actual_quantity) for row in forecasts] == [
        week[:3] for week in weeks
    ]
    forecast = np.array([row.forecast_quantity for row in forecasts])
    actual, baseline = np.array([week[2:] for week in weeks], dtype=float).T
    assert forecast.min() >= 0
    assert abs(forecast - actual).sum() < abs(baseline - actual).sum()
    assert forecast.sum() == pytest.approx(actual.sum(), rel=0.25)


def check_offers(spark, data_dir):
    """Validate each client's offers and return the hit counts of the model and a popularity baseline."""
    _, histories = run_query(
        data_dir,
        """SELECT client_id, list(DISTINCT product_id) FILTER (year(purchase_datetime) < 2024) AS owned,
                  list(DISTINCT product_id) FROM purchases GROUP BY 1 HAVING owned IS NOT NULL""",
    )
    buyer_counts = Counter(product for _, owned, _ in histories for product in owned)
    popular_products = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    offers_by_client = defaultdict(list)
    for offer in sorted(learning.recommend_products(spark, data_dir).collect()):
        offers_by_client[offer.client_id].append(offer)

    hits = baseline_hits = 0
    for client, owned, all_purchased in histories:
        candidates = [product for product in popular_products if product not in owned]
        offers = offers_by_client.pop(client, [])
        offered_ids = {offer.product_id for offer in offers}
        scores = [offer.score for offer in offers]
        assert [offer.offer_rank for offer in offers] == list(
            range(1, len(candidates[:10]) + 1)
        )
        assert len(offered_ids.intersection(candidates)) == len(
            offers
        ) and scores == sorted(scores, reverse=True)
        hits += len(offered_ids.intersection(all_purchased))
        baseline_hits += len(set(candidates[:10]).intersection(all_purchased))
    assert not offers_by_client
    return hits, baseline_hits


def test_offers_beat_popularity_baseline(spark, sample_dir):
    hits, baseline_hits = check_offers(spark, sample_dir)
    assert hits > baseline_hits


def test_every_client_gets_full_offer_list_on_edge_case_data(spark, odd_dir):
    check_offers(spark, odd_dir)


def test_offers_are_independent_of_history_partitioning(spark, sample_dir, monkeypatch):
    purchases_df = read_purchases(spark, sample_dir)
    cutoff = date(2022, 12, 31)
    expected = recommend(purchases_df, cutoff).collect()
    monkeypatch.setattr("tillbook.operators.skew.ROWS_PER_TASK", 7)
    assert_rows_equal(recommend(purchases_df, cutoff), expected)


def test_offers_match_for_single_task_and_multi_task_scoring(spark, monkeypatch):
    interactions = [
        (client, (client + 3 * step) % 41)
        for client in range(40)
        for step in range(client % 9 + 1)
    ]
    purchases_df = frame(
        spark, [make_purchase(client=c, product=p) for c, p in interactions]
    )
    cutoff = date(2023, 12, 31)
    single_task_offers = recommend(purchases_df, cutoff).collect()
    monkeypatch.setattr("tillbook.models.offers.LONG_HISTORY", 14)
    assert len(single_task_offers) == 400
    assert_rows_equal(recommend(purchases_df, cutoff), single_task_offers)


def test_offers_are_aggregated_and_ranked_without_shuffle_after_explode(spark, plan):
    purchases_df = frame(
        spark, [make_purchase(client=n % 3, product=n) for n in range(9)]
    )
    downstream_plan, generate_node, _ = plan(
        recommend(purchases_df, date(2023, 12, 31))
    ).partition("Generate")
    assert generate_node and "Exchange" not in downstream_plan


@pytest.mark.parametrize(("reach", "related"), [(1, [2]), (3, [2, 3, 4])])
def test_reach_limits_related_products(spark, reach, related):
    rows = [
        make_purchase(client=client, product=product)
        for client in range(30)
        for product in range(1, 7)
    ]
    offers = recommend(
        frame(spark, [*rows, make_purchase(client=99)]), date(2023, 12, 31), reach=reach
    ).collect()
    assert sorted(offer.product_id for offer in offers if offer.score > 1) == related


def test_models_fit_on_twenty_clients_with_mixed_labels(spark):
    months = {
        client: range(1, 13) if client % 2 else range(1, 3 + client // 4)
        for client in range(20)
    }
    rows = [
        make_purchase(f"2023-{month:02d}-10", client)
        for client in months
        for month in months[client]
    ]
    outlook = ClientOutlook(frame(spark, rows), date(2023, 12, 31))
    assert all(
        (row.churn_probability < 0.5) == (row.client_id % 2 == 1)
        for row in outlook.churn().collect()
    )
    assert all(
        (row.predicted_revenue > 15) == (row.client_id % 2 == 1)
        for row in outlook.revenue().collect()
    )


def test_offers_rank_client_affinity_above_popularity(spark):
    histories = {
        client: [1, 2] if client < 20 else [10 + client % 4] for client in range(200)
    } | {200: [1]}
    rows = [
        make_purchase(client=client, product=product)
        for client, products in histories.items()
        for product in products
    ]
    offers_df = recommend(frame(spark, rows), date(2023, 12, 31), offers=3).where(
        "client_id = 200"
    )
    assert_rows_equal(
        offers_df.select("offer_rank", "product_id"), [(1, 2), (2, 10), (3, 11)]
    )


@pytest.mark.parametrize(
    "name",
    [
        "predict_churn",
        "predict_client_revenue",
        "forecast_product_demand",
        "recommend_products",
    ],
)
def test_data_after_cutoff_does_not_leak_into_predictions(
    spark, odd_dir, tmp_path, name
):
    job = getattr(learning, name)
    history_df = read_purchases(spark, odd_dir).where("year(purchase_datetime) < 2024")
    history_df.write.parquet(str(tmp_path / "purchases.parquet"))
    with_future_df, without_future_df = (
        job(spark, data_dir, cutoff="2023-12-31").drop(
            "churned", "actual_revenue", "actual_quantity"
        )
        for data_dir in (odd_dir, str(tmp_path))
    )
    assert_rows_equal(with_future_df, without_future_df.collect())


def test_segments_are_compact_and_ordered_by_spend(spark, sample_dir):
    clients = to_float_pandas(learning.cluster_clients(spark, sample_dir))
    features = np.log1p(clients[list(segments.FEATURE_COLUMNS)])
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(clients.segment).mean()
    distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assignments = clients.segment.astype(int).to_numpy() - 1
    assert list(centroids.index) == [1, 2, 3, 4, 5]
    assert clients.groupby("segment").monetary.mean().is_monotonic_decreasing
    assert (distances.argmin(axis=1) == assignments).mean() >= 0.9
    assert (
        distances[np.arange(len(assignments)), assignments].sum()
        <= 0.35 * (features.to_numpy() ** 2).sum()
    )


@pytest.mark.parametrize(
    "prices", [[0], [1, 2], [5, 5, 5], [9, 9, 2, 1], [1] * 50 + [2, 3, 4, 1000]]
)
def test_segment_count_drops_only_with_too_few_distinct_feature_vectors(spark, prices):
    purchases_df = frame(
        spark,
        [
            make_purchase(client=client, price=price)
            for client, price in enumerate(prices)
        ],
    )
    expected = [
        (client, sorted(set(prices), reverse=True).index(price) + 1)
        for client, price in enumerate(prices)
    ]
    assert_rows_equal(
        segments.cluster_clients(purchases_df).select("client_id", "segment"), expected
    )


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_markov_chain_value_matches_reference_implementation(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sql = "SELECT client_id, datediff('month', DATE '2000-01-01', purchase_datetime), sum(total_price)::DOUBLE"
    monthly_revenue = defaultdict(dict)
    for client, month, revenue in run_query(
        data_dir, f"{sql} FROM purchases GROUP BY 1, 2"
    )[1]:
        monthly_revenue[client][month] = revenue
    last_month = max(map(max, monthly_revenue.values()))

    transitions = defaultdict(Counter)
    rewards = defaultdict(list)
    client_states = {}
    for client, months in monthly_revenue.items():
        for month in range(min(months), last_month + 1):
            active_months = [
                purchase_month for purchase_month in months if purchase_month <= month
            ]
            state = min(month - max(active_months), 6), min(len(active_months), 3)
            rewards[state].append(months.get(month, 0))
            if client in client_states:
                transitions[client_states[client]][state] += 1
            client_states[client] = state

    values = dict.fromkeys(rewards, 0.0)
    for _ in range(12):
        returns = {state: np.mean(rewards[state]) + values[state] for state in values}
        for state in values:
            next_states = transitions[state] or {state: 1}
            values[state] = np.average(
                [returns[next_state] for next_state in next_states],
                weights=list(next_states.values()),
            )
    assert_rows_equal(
        learning.recency_chain_value(spark, data_dir),
        [(c, *s, values[s]) for c, s in client_states.items()],
    )


def test_flags_shared_and_wholesale_accounts_but_not_loyal_or_one_time_bulk_buyers(
    spark,
):
    rng = random.Random(8)

    def generate_purchases(
        client, visits, quantities=(1, 1, 2, 3), month=None, genders="F"
    ):
        for _ in range(visits):
            timestamp = str(
                datetime(
                    2023,
                    month or rng.randint(1, 12),
                    rng.randint(1, 28),
                    12,
                    rng.randrange(60),
                )
            )
            for product in range(rng.randint(1, 3)):
                yield make_purchase(
                    timestamp,
                    client,
                    product,
                    quantity=rng.choice(quantities),
                    gender=rng.choice(genders),
                )

    loyal_id = 1000
    wholesale_id = 1001
    shared_id = 1002
    rows = [
        row
        for client in range(300)
        for row in generate_purchases(client, rng.randint(1, 12))
    ]
    rows += [
        *generate_purchases(loyal_id, 80),
        *generate_purchases(wholesale_id, 10, quantities=(40, 100)),
        *generate_purchases(shared_id, 400, month=3, genders="MF"),
    ]
    purchases_df = frame(
        spark,
        [
            *rows,
            make_purchase(client=7, quantity=300),
            make_purchase(client=999, quantity=100),
        ],
    )
    flags_df = unusual.flag_clients(purchases_df)
    flagged_df = flags_df.where("is_unusual").select("client_id", "reason")
    assert_rows_equal(
        flagged_df, [(wholesale_id, "items_per_row"), (shared_id, "checkouts_per_day")]
    )
    assert_rows_equal(
        unusual.exclude_flagged_clients(purchases_df, flags_df).agg(F.max("client_id")),
        [(loyal_id,)],
    )
