"""Customer enrichment, activity and retention queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderloom.functions.times import Period
from orderloom.plans import customers
from orderloom.queries import season
from orderloom.queries.inputs import staged_orders
from orderloom.sources.dataset import read_table


def enrich_with_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich staged rows with customer, product and city attributes."""
    return customers.enrich_with_lookups(
        staged_orders(spark, data_dir),
        profiles=read_table(spark, data_dir, "user_profiles"),
        catalog=read_table(spark, data_dir, "product_catalog"),
        cities=read_table(spark, data_dir, "city_lookup"),
    )


def same_day_repeat_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all orders, flagging repeat orders by the same customer on the same day."""
    return customers.same_day_repeats(staged_orders(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly customer retention for cohorts defined by first-purchase week."""
    return customers.cohort_retention(staged_orders(spark, data_dir))


def rolling_active_customers(
    spark: SparkSession,
    data_dir: str,
    first: date = season.FIRST_DAY,
    last: date = season.LAST_DAY,
) -> DataFrame:
    """Compute exact active customer counts per day over rolling 1-, 7- and 28-day windows."""
    return customers.rolling_active_customers(
        staged_orders(spark, data_dir), Period(first, last)
    )


def customer_rfm_scores(
    spark: SparkSession, data_dir: str, as_of: date = season.LAST_DAY
) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.rfm_scores(staged_orders(spark, data_dir), as_of)
