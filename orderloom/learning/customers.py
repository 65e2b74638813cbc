"""Customer churn prediction and RFM (recency, frequency, monetary value) segmentation."""

from datetime import date, timedelta

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    count,
    count_distinct,
    count_if,
    date_diff,
    lit,
    log,
    log1p,
    stddev_pop,
    struct,
    when,
)

from orderloom.functions.times import timestamp_literal, midnight
from orderloom.learning.linear import (
    Features,
    fit_logistic_regression,
    repartition_for_training,
)
from orderloom.plans.staging import is_successful
from orderloom.session import run_concurrently
from orderloom.sources.scratch import materialize

_CHURN_FEATURES = Features(
    numbers=["log_recency", "log_pace", "log_overdue", "log_recent_days"]
)
_SEGMENT_MEASURES = ("recency_days", "order_count", "revenue")


def churn_scores(staged: DataFrame, cutoff: date, horizon_days: int = 28) -> DataFrame:
    """Return each existing customer's churn probability and actual ``churned`` outcome.

    Churn means making no purchase in the ``horizon_days`` starting at the cutoff. To avoid label leakage,
    the model is trained on a cutoff one horizon earlier, whose outcomes are all known by the scoring cutoff.
    """
    horizon = timedelta(days=horizon_days)
    active_days = materialize(
        _filter_purchases_before(staged, cutoff + horizon)
        .select("user_id", "order_date")
        .distinct()
    )
    model = fit_logistic_regression(
        _build_churn_features(active_days, cutoff - horizon, horizon),
        _CHURN_FEATURES,
        penalty=3,
    )
    return model(_build_churn_features(active_days, cutoff, horizon)).select(
        "user_id",
        "recency_days",
        F.col("label").alias("churned"),
        F.col("estimate").alias("churn_probability"),
    )


def _build_churn_features(
    active_days: DataFrame, cutoff: date, horizon: timedelta
) -> DataFrame:
    """Build pre-cutoff features per existing customer, with ``label`` true if inactive during the horizon."""
    days_ago = date_diff(lit(cutoff), "order_date")
    days_before_cutoff = when(days_ago > 0, days_ago)
    customers = active_days.groupBy("user_id").agg(
        F.min(days_before_cutoff).alias("recency_days"),
        F.max(days_before_cutoff).alias("tenure_days"),
        count(days_before_cutoff).alias("active_days"),
        count_if(days_before_cutoff <= horizon.days).alias("recent_days"),
        (count_if(days_ago.between(1 - horizon.days, 0)) == 0).alias("label"),
    )
    # Active days per day from first to last purchase. Adding the horizon avoids inflated rates for new customers.
    purchase_rate = F.col("active_days") / (
        F.col("tenure_days") - F.col("recency_days") + horizon.days
    )
    return customers.dropna(subset="recency_days").withColumns(
        {
            "log_recency": log1p("recency_days"),
            "log_pace": log(purchase_rate),
            "log_overdue": log1p(purchase_rate * F.col("recency_days")),
            "log_recent_days": log1p("recent_days"),
        }
    )


def customer_segments(
    staged: DataFrame, as_of: date, num_segments: int = 5, num_runs: int = 3
) -> DataFrame:
    """Cluster customers by k-means on the standardised logarithms of recency, order count and revenue.

    Segments are numbered from 1 by descending revenue. The best of ``num_runs`` seeded runs is used.
    If there are at most ``num_segments`` distinct points, each point becomes its own segment.
    """
    customers = materialize(
        _filter_purchases_before(staged, as_of + timedelta(days=1))
        .groupBy("user_id")
        .agg(
            date_diff(lit(as_of), F.max("order_date")).alias("recency_days"),
            count_distinct("order_id").alias("order_count"),
            F.sum("amount").alias("revenue"),
        )
    )
    points = _with_standardised_point(customers)
    weighted_points = materialize(
        points.groupBy("point").agg(count("*").alias("weight"))
    )
    num_points = weighted_points.count()
    if num_points <= num_segments:
        centres = sorted(
            (point for point, _ in weighted_points.collect()),
            key=lambda point: point[::-1],
            reverse=True,
        )
        segment = array_position(
            lit(centres).cast("array<array<double>>"), F.col("point")
        )
        return points.select(*customers.columns, segment.cast("int").alias("segment"))

    model = _fit_best_kmeans(
        _with_features(repartition_for_training(weighted_points, num_points)),
        num_segments,
        num_runs,
    )
    revenues = [
        centre[_SEGMENT_MEASURES.index("revenue")] for centre in model.clusterCenters()
    ]
    clusters_by_revenue = sorted(
        range(len(revenues)), key=lambda cluster: -revenues[cluster]
    )
    segment = array_position(lit(clusters_by_revenue), F.col("prediction")).cast("int")
    return model.transform(_with_features(points)).select(
        *customers.columns, segment.alias("segment")
    )


def _with_standardised_point(customers: DataFrame) -> DataFrame:
    """Add ``point``, an array of z-scores of the log-transformed measures. Constant measures map to 0."""
    log_cols = [log1p(name) for name in _SEGMENT_MEASURES]
    stats = customers.agg(
        *(
            struct(avg(col), stddev_pop(col), F.max(col) > F.min(col))
            for col in log_cols
        )
    )
    z_scores = [
        (col - mean) / stddev if has_variance else lit(0.0)
        for col, (mean, stddev, has_variance) in zip(
            log_cols, stats.first(), strict=True
        )
    ]
    return customers.withColumn("point", array(*z_scores))


def _with_features(points: DataFrame) -> DataFrame:
    return points.withColumn("features", array_to_vector(F.col("point")))


def _fit_best_kmeans(weighted_points: DataFrame, k: int, num_runs: int) -> KMeansModel:
    # An extreme outlier can consume a whole initialisation step, so k steps are needed to ensure k centres.
    estimators = (
        KMeans(k=k, seed=seed, weightCol="weight", initSteps=k, maxIter=50)
        for seed in range(num_runs)
    )
    models = run_concurrently(
        weighted_points.sparkSession,
        lambda kmeans: kmeans.fit(weighted_points),
        estimators,
    )
    return min(
        models,
        key=lambda model: (
            model.summary.clusterSizes.count(0),
            model.summary.trainingCost,
        ),
    )


def _filter_purchases_before(staged: DataFrame, cutoff: date) -> DataFrame:
    is_before_cutoff = F.col("event_ts") < timestamp_literal(midnight(cutoff))
    return staged.where(
        is_successful() & F.col("user_id").isNotNull() & is_before_cutoff
    )
