"""Reconcile the revenue mart with booked revenue and track restatements caused by late-arriving data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_diff,
    every,
    greatest,
    lit,
    struct,
    to_date,
    when,
)

from orderloom.functions.numbers import count_or_zero, money_or_zero, percent
from orderloom.functions.statuses import status_step
from orderloom.plans.staging import is_successful


def revenue_bridge(staged_df: DataFrame) -> DataFrame:
    """Split the mart's daily gross revenue into booked revenue and three sources of overcounting.

    The mart sums all successful rows. ``resent_amount`` comes from duplicate rows of the same event,
    ``later_steps_amount`` from an order's events after its first successful one, and ``cancelled_amount``
    from orders cancelled at any time. The remainder, ``booked_revenue``, counts each order once.
    If duplicates of an event have different amounts, the highest is used.
    """
    order_date = to_date("event_ts").alias("order_date")
    event_totals_df = (
        staged_df.where(is_successful())
        .groupBy("order_id", "status", "event_ts")
        .agg(F.sum("amount").alias("all_rows"), F.max("amount").alias("once"))
        .groupBy(order_date)
        .agg(F.sum("all_rows").alias("all_rows"), F.sum("once").alias("events"))
    )
    booking = struct("event_ts", status_step(), -col("amount"), "amount")
    order_totals_df = (
        staged_df.groupBy("order_id")
        .agg(
            F.min(when(is_successful(), booking)).alias("booking"),
            every(is_successful()).alias("stands"),
        )
        .select("booking.event_ts", "booking.amount", "stands")
        .groupBy(order_date)
        .agg(
            F.sum(when(~col("stands"), col("amount"))).alias("cancelled"),
            F.sum(when(col("stands"), col("amount"))).alias("booked"),
            count_if("stands").alias("orders"),
        )
    )
    cancelled_amount = money_or_zero("cancelled")
    booked_revenue = money_or_zero("booked")
    return event_totals_df.join(order_totals_df, "order_date", "left").select(
        "order_date",
        money_or_zero("all_rows").alias("gross_revenue"),
        money_or_zero(col("all_rows") - col("events")).alias("resent_amount"),
        money_or_zero(col("events") - cancelled_amount - booked_revenue).alias(
            "later_steps_amount"
        ),
        cancelled_amount.alias("cancelled_amount"),
        booked_revenue.alias("booked_revenue"),
        count_or_zero("orders").alias("booked_orders"),
    )


def revenue_restatements(staged_df: DataFrame) -> DataFrame:
    """Return each day's added revenue, running total and share of the final total as late rows arrive.

    ``days_late`` is the calendar days from event to ingestion. Negative values from clock skew are clamped to 0.
    """
    days_late = greatest(date_diff(to_date("ingested_at"), "order_date"), lit(0))
    arrivals_df = (
        staged_df.where(is_successful())
        .groupBy("order_date", days_late.alias("days_late"))
        .agg(count("*").alias("row_count"), F.sum("amount").alias("added_revenue"))
    )
    day_window = Window.partitionBy("order_date")
    cumulative, total = (
        F.sum("added_revenue").over(window)
        for window in (day_window.orderBy("days_late"), day_window)
    )
    return arrivals_df.withColumns(
        {
            "reported_revenue": money_or_zero(cumulative),
            "settled_pct": percent(cumulative, total),
        }
    )
