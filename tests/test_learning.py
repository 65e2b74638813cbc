"""Tests that the models beat simple baselines on held-out data, avoid data leakage and score edge-case rows."""

import math
from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from orderloom.learning.linear import Features, fit_ridge_regression
from orderloom.learning.unusual import SIGNALS
from orderloom.queries import predictions
from tests.awkward_shop import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    at,
    make_raw_row,
    collect_rows,
    collect_sql_rows,
    run_cases,
    write_tables,
)

CUTOFF = datetime(2024, 2, 25)

# Key columns, prediction column and exclusive training cutoff for each model.
MODELS = {
    "demand_forecast": (
        ["category", "forecast_date"],
        "forecast_orders",
        datetime(2024, 3, 10),
    ),
    "customer_churn_scores": (["user_id"], "churn_probability", CUTOFF),
    "cancellation_risk_scores": (["order_id"], "cancel_probability", CUTOFF),
    "delivery_time_estimates": (["order_id"], "predicted_hours", CUTOFF),
    "product_recommendations": (["user_id", "rec_rank", "product_id"], "score", CUTOFF),
}

_MILESTONES = """
    SELECT order_id, min(event_ts) FILTER (status = 'placed') AS placed_at, bool_or(status = 'cancelled') AS cancelled,
        min(event_ts) FILTER (status = 'delivered') AS delivered_at
    FROM $valid_rows GROUP BY ALL HAVING placed_at >= '2024-02-25'
"""

# Each model's prediction column, and reference SQL for its remaining columns (keys and observed outcomes).
GROUND_TRUTH = {
    "customer_churn_scores": (
        "churn_probability",
        """
        SELECT user_id, DATE '2024-02-25' - max(event_ts::DATE) FILTER (event_ts < '2024-02-25') AS recency_days,
            NOT bool_or(event_ts >= '2024-02-25' AND event_ts < '2024-03-24')
        FROM $successful_rows WHERE user_id IS NOT NULL GROUP BY user_id HAVING recency_days IS NOT NULL
        """,
    ),
    "cancellation_risk_scores": (
        "cancel_probability",
        f"SELECT order_id, placed_at, cancelled FROM ({_MILESTONES})",
    ),
    "delivery_time_estimates": (
        "predicted_hours",
        f"""
        SELECT order_id, placed_at,
            CASE WHEN delivered_at >= placed_at THEN (epoch_us(delivered_at) - epoch_us(placed_at)) / 3.6e9 END
        FROM ({_MILESTONES})
        """,
    ),
    "customer_segments": (
        "segment",
        """
        SELECT user_id, DATE '2024-03-24' - max(event_ts::DATE), count(DISTINCT order_id), sum(amount)
        FROM $successful_rows WHERE user_id IS NOT NULL AND event_ts < '2024-03-25' GROUP BY user_id
        """,
    ),
    "demand_forecast": (
        "forecast_orders",
        """
        WITH demand AS (
            SELECT trim(category, ' ') AS category, event_ts::DATE AS day, count(DISTINCT order_id) AS orders
            FROM $successful_rows WHERE category IS NOT NULL GROUP BY ALL
        ), ahead AS (
            SELECT category, DATE '2024-03-10' + unnest(range(14))::INT AS day, sum(orders) / 97 AS baseline
            FROM demand WHERE demand.day BETWEEN '2023-12-04' AND '2024-03-09' GROUP BY category
        )
        SELECT category, day, coalesce(orders, 0), baseline FROM ahead LEFT JOIN demand USING (category, day)
        """,
    ),
}


@pytest.fixture(scope="module")
def sample(data_root):
    return str(data_root / "sf0.1")


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@pytest.fixture(scope="module")
def facts(request, spark, awkward_shop):
    def collect_without_prediction(name):
        return collect_rows(
            getattr(predictions, name)(spark, awkward_shop).drop(GROUND_TRUTH[name][0])
        )

    return run_cases(request, collect_without_prediction)


@pytest.mark.parametrize("name", GROUND_TRUTH)
def test_keys_and_observed_outcomes_match_reference_sql(facts, awkward_shop, name):
    expected = collect_sql_rows(awkward_shop, GROUND_TRUTH[name][1])
    assert expected
    assert_same_rows(facts[name].result(), expected)


def test_forecast_beats_mean_baseline(spark, sample):
    forecast = predictions.demand_forecast(spark, sample).toArrow().to_pandas()
    errors = (
        forecast[["forecast_orders", "baseline_orders"]]
        .sub(forecast.actual_orders, axis=0)
        .abs()
        .sum()
    )
    assert len(forecast) == 14 * forecast.category.nunique()
    assert errors.forecast_orders <= 0.85 * errors.baseline_orders


def test_churn_scores_match_recency_baseline_auc_and_are_calibrated(spark, sample):
    customers = predictions.customer_churn_scores(spark, sample).toArrow().to_pandas()
    scores = customers.churn_probability
    churned = customers.churned
    assert (
        area_under_curve(scores, churned)
        >= area_under_curve(customers.recency_days, churned) - 0.05
    )
    assert ((scores - churned) ** 2).mean() < churned.var(ddof=0)


def test_cancellation_risk_meets_auc_threshold_and_is_calibrated(spark, sample):
    orders = predictions.cancellation_risk_scores(spark, sample).toArrow().to_pandas()
    assert area_under_curve(orders.cancel_probability, orders.was_cancelled) >= 0.70
    assert abs(orders.cancel_probability.mean() - orders.was_cancelled.mean()) <= 0.05


def test_delivery_estimates_beat_median_baseline(spark, sample):
    orders = (
        predictions.delivery_time_estimates(spark, sample)
        .where("placed_at < '2024-03-17'")
        .toArrow()
        .to_pandas()
    )
    hours = orders.actual_hours.dropna()
    assert (orders.predicted_hours - hours).abs().median() <= 0.75 * (
        hours - hours.median()
    ).abs().median()


def test_segments_have_low_within_cluster_variance(spark, sample):
    customers = predictions.customer_segments(spark, sample).toArrow().to_pandas()
    log_features = np.log1p(
        customers[["recency_days", "order_count", "revenue"]].astype(float)
    )
    points = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = points.groupby(customers.segment).mean()
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [1, 2, 3, 4, 5]
    assert (distances.argmin(axis=1) + 1 == customers.segment).mean() >= 0.95
    assert (
        distances[np.arange(len(points)), customers.segment - 1].sum()
        <= 0.30 * (points**2).sum().sum()
    )


@pytest.mark.parametrize("count", range(1, 7))
def test_small_inputs_use_as_many_segments_as_possible(spark, tmp_path, count):
    rows = [
        make_raw_row(order_id=f"o{n}", user_id=f"u{n}", amount=1000 // (n + 1))
        for n in range(count)
    ]
    segments_df = predictions.customer_segments(
        spark, write_tables(tmp_path, raw_orders=rows), at(0).date()
    )
    labels = [
        segment
        for _, segment in sorted(collect_rows(segments_df, "user_id", "segment"))
    ]
    assert (
        len(labels) == count
        and labels == sorted(labels)
        and set(labels) == set(range(1, min(count, 5) + 1))
    )


@pytest.mark.parametrize("step", [0.25, 0.1])
def test_similar_customers_with_extreme_outlier_use_all_segments(spark, tmp_path, step):
    rows = [
        make_raw_row(order_id=f"o{n}", user_id=f"u{n}", amount=round(100 + n * step, 2))
        for n in range(60)
    ]
    rows += [
        make_raw_row(order_id=f"g{n}", user_id="guest", amount=5000) for n in range(200)
    ]
    data_dir = write_tables(tmp_path, raw_orders=rows)
    segments = collect_rows(
        predictions.customer_segments(spark, data_dir, at(0).date()), "segment"
    )
    assert len(segments) == 61 and set(segments) == {(1,), (2,), (3,), (4,), (5,)}


def test_ridge_regression_learns_rare_value_of_high_cardinality_feature(spark):
    city = when(col("id") < 3, "rare").otherwise((col("id") % 300).cast("string"))
    train_df = spark.range(3000).select(
        city.alias("city"), (city == "rare").cast("double").alias("label")
    )
    model = fit_ridge_regression(train_df, Features(["city"]), penalty=0.01)
    estimates = dict(
        collect_rows(
            model(spark.sql("VALUES ('rare'), ('7'), ('unseen'), (NULL) AS new(city)"))
        )
    )
    assert estimates.pop("rare") > 0.8 and max(estimates.values()) < 0.1


def test_recommendations_exclude_past_purchases_and_beat_bestseller_baseline(
    spark, sample
):
    train_items = defaultdict(set)
    test_items = defaultdict(set)
    recommended = defaultdict(set)
    purchases_sql = "SELECT user_id, product_id, event_ts FROM $successful_rows WHERE user_id || product_id IS NOT NULL"
    for user, product, event_ts in collect_sql_rows(sample, purchases_sql):
        (train_items if event_ts < CUTOFF else test_items)[user].add(product)
    for user, product in collect_rows(
        predictions.product_recommendations(spark, sample), "user_id", "product_id"
    ):
        recommended[user].add(product)
    buyer_counts = Counter(
        product for products in train_items.values() for product in products
    )
    bestsellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    hits = baseline_hits = 0
    for user, products in train_items.items():
        baseline = [
            product
            for product in bestsellers[: len(products) + 10]
            if product not in products
        ][:10]
        assert len(recommended[user]) == len(baseline) and recommended[user].isdisjoint(
            products
        )
        hits += not test_items[user].isdisjoint(recommended[user])
        baseline_hits += not test_items[user].isdisjoint(baseline)
    assert hits > baseline_hits


@pytest.mark.parametrize("name", MODELS)
def test_post_cutoff_outcomes_do_not_leak_into_predictions(
    spark, awkward_shop, tmp_path, name
):
    key_columns, prediction_column, cutoff = MODELS[name]
    tables = generate_edge_case_tables()
    # Drop all events from the cutoff onward, except the "placed" events that order-level models need to score.
    tables["raw_orders"] = [
        row
        for row in tables["raw_orders"]
        if (row["event_ts"] or cutoff) < cutoff
        or (key_columns == ["order_id"] and row["status"] == "placed")
    ]
    with_outcomes, without_outcomes = (
        collect_rows(
            getattr(predictions, name)(spark, data_dir), *key_columns, prediction_column
        )
        for data_dir in (awkward_shop, write_tables(tmp_path, **tables))
    )
    assert with_outcomes and all(
        math.isfinite(row[-1]) and row[-1] >= 0 for row in with_outcomes
    )
    assert_same_rows(without_outcomes, with_outcomes)


def test_only_injected_anomalies_are_flagged_for_review(spark, tmp_path):
    normal_rows = [
        make_raw_row(
            order_id=f"o{n}",
            user_id=f"u{n % 20}",
            quantity=1 + n % 3,
            amount=100 * (1 + n % 3),
            event_ts=at(n),
        )
        for n in range(200)
    ]
    anomalous_rows = [
        make_raw_row(order_id="price", unit_price=10, quantity=20, amount=200),
        make_raw_row(order_id="arithmetic", amount=1000),
        make_raw_row(
            order_id="spend",
            user_id="u2",
            product_id="P2",
            unit_price=90000,
            amount=90000,
        ),
        make_raw_row(order_id="quantity", user_id="u3", quantity=500, unit_price=None),
        make_raw_row(order_id="o4", user_id="u4", amount=2000, event_ts=at(300)),
    ]
    row_with_nulls = make_raw_row(
        order_id="bare", user_id=None, product_id=None, quantity=None, unit_price=None
    )
    data_dir = write_tables(
        tmp_path, raw_orders=[*normal_rows, *anomalous_rows, row_with_nulls]
    )
    scores = collect_rows(
        predictions.unusual_order_scores(spark, data_dir),
        "order_id",
        "main_reason",
        "needs_review",
    )
    assert len(scores) == 205
    assert {row[:2] for row in scores if row[2]} == {
        *((signal, signal) for signal in SIGNALS),
        ("o4", "arithmetic"),
    }
