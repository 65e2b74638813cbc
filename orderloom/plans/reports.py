"""Reports by ingest date. Unlike the marts, they include every row with an order id, even invalid ones."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc_nulls_first,
    monotonically_increasing_id,
    to_date,
    upper,
    when,
)

from orderloom.functions.numbers import mean_money, percent_of_group
from orderloom.functions.times import timestamp_literal
from orderloom.operators.ordered import nulls_last, ordered_groups, row_number
from orderloom.plans.marts import sort_by_date_and_measure

# Exclusive lower bounds on amount for the medium-value and high-value segments.
SEGMENT_BOUNDS = (1000, 10000)


def stage_by_ingest_date(raw_df: DataFrame) -> DataFrame:
    """Stage all rows with an order id for the reports. ``amount_usd`` is an alias, not a currency conversion."""
    return raw_df.where(col("order_id").isNotNull()).select(
        "order_id",
        "product_id",
        "city",
        upper("status").alias("status_clean"),
        col("amount").alias("amount_usd"),
        to_date("ingested_at").alias("order_date"),
    )


def segment_orders(
    orders_df: DataFrame, bounds: Sequence[int] = SEGMENT_BOUNDS
) -> DataFrame:
    """Add ``order_segment``. Amounts equal to a bound fall in the lower segment, and nulls in the lowest."""
    medium_bound, high_bound = bounds
    amount = col("amount_usd")
    segment = (
        when(amount > high_bound, "high_value")
        .when(amount > medium_bound, "medium_value")
        .otherwise("low_value")
    )
    return orders_df.withColumn("order_segment", segment)


def daily_order_rank(orders_df: DataFrame) -> DataFrame:
    """Number each day's rows by amount descending, nulls first, breaking ties by order id and status."""
    columns = ["order_id", "status_clean", "amount_usd"]
    # Add a unique tiebreaker so that even a run of exact duplicates can be split across slices.
    with_id_df = orders_df.select(
        "order_date", *columns, monotonically_increasing_id().alias("copy")
    )
    sort_keys = [-col("amount_usd"), "order_id", *nulls_last("status_clean"), "copy"]
    ranked = ordered_groups(with_id_df, ["order_date"], sort_keys).measure(
        daily_rank=row_number()
    )
    return ranked.rows.select("order_date", "daily_rank", *columns)


def city_daily_revenue(orders_df: DataFrame, now: datetime | None = None) -> DataFrame:
    """Return row count and total, mean and max amount per date and raw city, by date and revenue descending."""
    metrics_df = orders_df.groupBy(col("order_date").alias("revenue_date"), "city").agg(
        count("*").alias("order_count"),
        F.sum("amount_usd").alias("total_revenue"),
        mean_money("amount_usd").alias("avg_order_value"),
        F.max("amount_usd").alias("max_order"),
    )
    return sort_by_date_and_measure(
        metrics_df.withColumn("updated_at", timestamp_literal(now)),
        "total_revenue",
        "revenue_date",
    )


def status_share_by_city(orders_df: DataFrame) -> DataFrame:
    """Count rows by city and status, with each count's percentage of the city total."""
    counts_df = orders_df.groupBy("city", "status_clean").agg(
        count("*").alias("order_count")
    )
    return counts_df.withColumn("pct_of_city", percent_of_group("order_count", "city"))


def top_n_products(orders_df: DataFrame, n: int = 100) -> DataFrame:
    """Return the top n product ids by revenue, including cancelled rows. Null revenue ranks first."""
    by_revenue = desc_nulls_first("total_revenue")
    by_id = asc_nulls_last("product_id")
    products_df = orders_df.groupBy("product_id").agg(
        count("*").alias("times_ordered"),
        F.sum("amount_usd").alias("total_revenue"),
        mean_money("amount_usd").alias("avg_price"),
    )
    # Any product that outranks a top-n product is also in the top n, so ranking after the limit gives global ranks.
    rank = F.rank().over(Window.orderBy(by_revenue)).cast("bigint")
    top_n_df = products_df.orderBy(by_revenue, by_id).limit(n)
    return top_n_df.withColumn("revenue_rank", rank).orderBy(by_revenue, by_id)


def report_models(raw_df: DataFrame) -> dict[str, DataFrame]:
    """Return the report staging model and the four reports that have data quality tests, keyed by name."""
    orders_df = stage_by_ingest_date(raw_df)
    return {
        "stage_by_ingest_date": orders_df,
        "segment_orders": segment_orders(orders_df),
        "city_daily_revenue": city_daily_revenue(orders_df),
        "status_share_by_city": status_share_by_city(orders_df),
        "top_n_products": top_n_products(orders_df),
    }
