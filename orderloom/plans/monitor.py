"""Monitoring panels and a snapshot that combines them in one table. Raw rows are counted without cleaning."""

from collections.abc import Mapping
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    asc_nulls_last,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    struct,
    to_date,
    when,
)

from orderloom.functions.numbers import (
    mean_money,
    money_or_zero,
    ratio,
    rounded_percent,
)
from orderloom.functions.times import timestamp_literal, micros_between
from orderloom.plans.staging import is_successful
from orderloom.schema import MONEY_TOTAL

RECENT_WINDOWS = {"last_1m": timedelta(minutes=1), "last_5m": timedelta(minutes=5)}

_SECTIONS = ["ingest", "status", "city", "mart", "revenue"]


def ingest_summary(
    raw_df: DataFrame,
    as_of: datetime | None = None,
    windows: Mapping[str, timedelta] = RECENT_WINDOWS,
) -> DataFrame:
    """Return one row with the ``total`` row count, per-window counts and ``latest`` ingest time, in one scan.

    Each window looks back from ``as_of`` (default: the current time) and has no upper bound.
    """
    counts = (
        count_if(_ingested_within(lookback, as_of)).alias(name)
        for name, lookback in windows.items()
    )
    return raw_df.agg(
        count("*").alias("total"), *counts, F.max("ingested_at").alias("latest")
    )


def status_breakdown(raw_df: DataFrame) -> DataFrame:
    """Return the row count and share of all rows for each raw status value, most frequent first."""
    return _count_by_column(raw_df, "status")


def top_cities(raw_df: DataFrame, k: int = 5) -> DataFrame:
    """Return the k most frequent raw city values with their share of all rows."""
    return _count_by_column(raw_df, "city").limit(k)


def mart_row_counts(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``row_count`` of each ``mart``. Requires at least one mart."""
    count_dfs = (
        df.agg(lit(name).alias("mart"), count("*").alias("row_count"))
        for name, df in marts.items()
    )
    return reduce(DataFrame.unionByName, count_dfs)


def revenue_summary(daily_revenue_df: DataFrame) -> DataFrame:
    """Sum revenue, orders and customers across the revenue mart.

    Orders and customers are counted once per day, city and category. See ``trends.revenue_cube`` for
    overall distinct counts.
    """
    return daily_revenue_df.agg(
        F.sum("gross_revenue").cast(MONEY_TOTAL).alias("total_revenue"),
        F.sum("total_orders").alias("total_orders"),
        F.sum("unique_customers").alias("unique_customers"),
    )


def build_monitor_snapshot(
    raw_df: DataFrame, marts: Mapping[str, DataFrame], as_of: datetime | None = None
) -> DataFrame:
    """Union all panels into rows keyed by ``section`` and ``item``, omitting sections whose marts are missing."""
    ingest_df = ingest_summary(raw_df, as_of)
    items = [
        struct(lit(name), col(name), lit(None)) for name in ("total", *RECENT_WINDOWS)
    ]
    items.append(struct(lit("latest"), lit(None), col("latest")))
    item_schema = "struct<item: string, figure: bigint, latest_ts: timestamp>"
    sections = {
        "ingest": ingest_df.select(
            inline(array(*(item.cast(item_schema) for item in items)))
        ),
        "status": status_breakdown(raw_df).toDF("item", "figure", "share_pct"),
        "city": top_cities(raw_df).toDF("item", "figure", "share_pct"),
    }
    if marts:
        sections["mart"] = mart_row_counts(marts).toDF("item", "figure")
    if "mart_daily_revenue" in marts:
        sections["revenue"] = revenue_summary(marts["mart_daily_revenue"]).unpivot(
            [], None, "item", "figure"
        )

    section_dfs = (df.withColumn("section", lit(name)) for name, df in sections.items())
    return (
        reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), section_dfs
        )
        .select(
            "section", "item", col("figure").cast(MONEY_TOTAL), "share_pct", "latest_ts"
        )
        .orderBy(
            array_position(lit(_SECTIONS), col("section")),
            desc("figure"),
            asc_nulls_last("item"),
        )
    )


def ingest_throughput(raw_df: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Return last-minute and last-hour event counts, events per second, and the last hour's mean ingest latency."""
    last_minute_count = count_if(_ingested_within(timedelta(minutes=1), as_of))
    latency_micros = micros_between("event_ts", "ingested_at").cast("decimal(20,0)")
    return raw_df.where(_ingested_within(timedelta(hours=1), as_of)).agg(
        last_minute_count.alias("events_last_minute"),
        count("*").alias("events_last_hour"),
        (last_minute_count / 60).alias("events_per_second"),
        (ratio(F.sum(latency_micros), count(latency_micros)) / 1000).alias(
            "avg_latency_ms"
        ),
    )


def revenue_kpis(staged_df: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Compute revenue on the ``as_of`` date, all-time revenue and average order value from successful rows."""
    is_today = col("order_date") == to_date(timestamp_literal(as_of))
    return staged_df.where(is_successful()).agg(
        money_or_zero(F.sum(when(is_today, col("amount")))).alias("today_revenue"),
        money_or_zero(F.sum("amount")).alias("all_time_revenue"),
        mean_money("amount").alias("avg_order_value"),
    )


def _ingested_within(lookback: timedelta, as_of: datetime | None) -> Column:
    return col("ingested_at") >= timestamp_literal(as_of) - lit(lookback)


def _count_by_column(raw_df: DataFrame, column: str) -> DataFrame:
    counts_df = raw_df.groupBy(column).agg(count("*").alias("row_count"))
    # The scalar subquery for the total reuses the shuffle of the counts, so the raw data is scanned once.
    share_pct = rounded_percent(
        "row_count", counts_df.select(F.sum("row_count")).scalar(), "decimal(4,1)"
    )
    return counts_df.withColumn("share_pct", share_pct).orderBy(
        desc("row_count"), asc_nulls_last(column)
    )
