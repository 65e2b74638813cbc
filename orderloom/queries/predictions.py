"""Forecasts, scores and segments from models trained on the order history."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from orderloom.functions.times import Period
from orderloom.learning import customers, demand, orders, recommendations, unusual
from orderloom.queries import season
from orderloom.queries.inputs import staged_orders
from orderloom.sources.dataset import read_table


def demand_forecast(
    spark: SparkSession,
    data_dir: str,
    first: date = season.FIRST_DAY,
    last: date = season.LAST_DEMAND_TRAINING_DAY,
) -> DataFrame:
    """Forecast daily orders per category for the two weeks after the training period."""
    return demand.demand_forecast(staged_orders(spark, data_dir), Period(first, last))


def customer_churn_scores(
    spark: SparkSession, data_dir: str, cut: date = season.PREDICTION_DAY
) -> DataFrame:
    """Predict each customer's probability of churn (no orders in the four weeks from the cutoff)."""
    return customers.churn_scores(staged_orders(spark, data_dir), cut)


def cancellation_risk_scores(
    spark: SparkSession, data_dir: str, cut: datetime = season.PREDICTION_CUTOFF
) -> DataFrame:
    """Predict the cancellation probability of each order placed at or after the cutoff."""
    return orders.cancellation_risk(
        staged_orders(spark, data_dir), read_table(spark, data_dir, "city_lookup"), cut
    )


def delivery_time_estimates(
    spark: SparkSession, data_dir: str, cut: datetime = season.PREDICTION_CUTOFF
) -> DataFrame:
    """Predict the delivery time of each order placed at or after the cutoff."""
    return orders.delivery_estimates(
        staged_orders(spark, data_dir), read_table(spark, data_dir, "city_lookup"), cut
    )


def customer_segments(
    spark: SparkSession, data_dir: str, as_of: date = season.LAST_DAY
) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value."""
    return customers.customer_segments(staged_orders(spark, data_dir), as_of)


def product_recommendations(
    spark: SparkSession, data_dir: str, cut: datetime = season.PREDICTION_CUTOFF
) -> DataFrame:
    """Recommend ten new products to each customer based on purchases before the cutoff."""
    return recommendations.recommend_products(staged_orders(spark, data_dir), cut)


def unusual_order_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each order's anomaly score relative to its customer and product baselines."""
    return unusual.order_anomaly_scores(
        staged_orders(spark, data_dir),
        profiles=read_table(spark, data_dir, "user_profiles"),
        catalog=read_table(spark, data_dir, "product_catalog"),
    )
