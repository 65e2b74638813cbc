"""The staging and enrichment layers that feed the marts. Every step accepts a batch or streaming DataFrame."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, hour, lit, lower, to_date, trim, when

from orderloom.functions.text import title_case
from orderloom.functions.times import weekday_name
from orderloom.schema import EVENT_FIELDS, RAW_COLUMNS, STATUSES

STAGED_VIEW = "stg_orders"
ENRICHED_VIEW = "int_orders_enriched"

# Exclusive upper bounds on amount for the low, mid and high value buckets.
VALUE_BOUNDS = (500, 2000, 6000)

# Maps each payment type to its normalized payment methods.
PAYMENT_TYPES = {
    "digital": ("upi", "net banking"),
    "card": ("credit card", "debit card"),
    "cash_on_delivery": ("cod",),
}


def validity_rules(statuses: Sequence[str] = STATUSES) -> dict[str, Column]:
    """Return the conditions a valid row must meet, keyed by failure reason."""
    return {
        "missing_order_id": col("order_id").isNotNull(),
        "bad_event_ts": col("event_ts").isNotNull(),
        "bad_amount": col("amount") > 0,
        "bad_status": col("status").isin(list(statuses)),
    }


def is_valid(statuses: Sequence[str] = STATUSES) -> Column:
    """True for a row with an order id, an event timestamp, a positive amount and an accepted status (exact match)."""
    has_order_id, has_event_ts, has_valid_amount, has_valid_status = validity_rules(
        statuses
    ).values()
    return has_order_id & has_event_ts & has_valid_amount & has_valid_status


def is_successful() -> Column:
    """True for a row whose status is neither null nor cancelled, regardless of the order's other rows."""
    return col("status").isNotNull() & (col("status") != "cancelled")


def filter_valid_orders(
    raw_df: DataFrame, statuses: Sequence[str] = STATUSES
) -> DataFrame:
    """Drop invalid rows. Validation runs before normalization, so a status of 'Placed' is invalid."""
    return raw_df.where(is_valid(statuses))


def normalize_text(orders: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Trim descriptive text, lowercase status and payment method, and title-case city. Skip columns in ``keep``."""
    normalized_columns = {
        "product_name": trim("product_name"),
        "category": trim("category"),
        "status": lower(trim("status")),
        "city": title_case(trim("city")),
        "payment_method": lower(trim("payment_method")),
    }
    return orders.withColumns(
        {name: expr for name, expr in normalized_columns.items() if name not in keep}
    )


def add_date_parts(orders: DataFrame) -> DataFrame:
    """Add ``order_date`` and ``order_hour`` from the event time."""
    return orders.withColumns(
        {"order_date": to_date("event_ts"), "order_hour": hour("event_ts")}
    )


def stage_events(events_df: DataFrame) -> DataFrame:
    """Return valid events with normalized text, order date and hour. Duplicates and extra columns are preserved."""
    # Valid statuses are already normalized. Leaving the column unchanged allows predicate pushdown on it.
    return add_date_parts(
        normalize_text(filter_valid_orders(events_df), keep=["status"])
    )


def stage_orders(raw_df: DataFrame) -> DataFrame:
    """Build the staging model from the raw table's fourteen columns."""
    return stage_events(raw_df.select(*RAW_COLUMNS))


def bucket_value(orders: DataFrame, bounds: Sequence[int] = VALUE_BOUNDS) -> DataFrame:
    """Add ``value_bucket``: low, mid or high based on three exclusive upper bounds, otherwise premium."""
    named_bounds = zip(("low", "mid", "high"), bounds, strict=True)
    cases = (when(col("amount") < bound, name) for name, bound in named_bounds)
    return orders.withColumn("value_bucket", coalesce(*cases, lit("premium")))


def classify_payment(
    orders: DataFrame, groups: Mapping[str, Sequence[str]] = PAYMENT_TYPES
) -> DataFrame:
    """Add ``payment_type`` from the normalized payment method; unlisted and null methods map to 'other'."""
    cases = (
        when(col("payment_method").isin(list(methods)), name)
        for name, methods in groups.items()
    )
    return orders.withColumn("payment_type", coalesce(*cases, lit("other")))


def flag_successful(orders: DataFrame) -> DataFrame:
    """Add ``is_successful``."""
    return orders.withColumn("is_successful", is_successful())


def add_weekday(orders: DataFrame, pad: bool = True) -> DataFrame:
    """Add ``day_of_week``, the English name of the event's weekday."""
    return orders.withColumn("day_of_week", weekday_name("event_ts", pad))


def enrich_orders(staged_df: DataFrame) -> DataFrame:
    """Build the intermediate model by adding value bucket, payment type, success flag and weekday to staged rows."""
    return (
        staged_df.select(
            *EVENT_FIELDS, "order_date", "order_hour", "is_high_value", "ingested_at"
        )
        .transform(bucket_value)
        .transform(classify_payment)
        .transform(flag_successful)
        .transform(add_weekday)
    )


def register_views(raw_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Register the staged and enriched DataFrames as temporary views and return both."""
    staged_df = stage_orders(raw_df)
    enriched_df = enrich_orders(staged_df)
    staged_df.createOrReplaceTempView(STAGED_VIEW)
    enriched_df.createOrReplaceTempView(ENRICHED_VIEW)
    return staged_df, enriched_df
