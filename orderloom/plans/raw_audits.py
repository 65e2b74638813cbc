"""Completeness, validity and timeliness audits of the raw table."""

from collections.abc import Sequence
from datetime import timedelta
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    length,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    to_date,
    trim,
    when,
)

from orderloom.functions.numbers import (
    count_or_zero,
    percent,
    percent_of_group,
    rounded_percent,
)
from orderloom.functions.times import (
    micros_between,
    seconds_between,
    interval_index,
    to_micros,
)
from orderloom.operators.joins import join_lookup
from orderloom.operators.ordered import ordered_groups, lag_value
from orderloom.plans.staging import is_valid
from orderloom.schema import EVENT_FIELDS, TEXT_LIMITS
from orderloom.session import get_shuffle_partitions
from orderloom.sources.scratch import materialize

# Exclusive upper bounds. A delay is assigned to the first bucket it matches.
DELAY_BUCKETS = {
    "negative": timedelta(0),
    "under_30s": timedelta(seconds=30),
    "under_1m": timedelta(minutes=1),
    "under_10m": timedelta(minutes=10),
    "under_1h": timedelta(hours=1),
    "under_1d": timedelta(days=1),
}


def quality_profile(raw_df: DataFrame) -> DataFrame:
    """Return one row of metrics for event field completeness, order id uniqueness and row validity."""
    null_field_count = sum(col(name).isNull().cast("int") for name in EVENT_FIELDS)
    counts_df = raw_df.agg(
        count("*").alias("row_count"),
        count_or_zero(F.sum(null_field_count)).alias("null_cells"),
        count("order_id").alias("ids"),
        count_distinct("order_id").alias("distinct_ids"),
        count_if(is_valid()).alias("valid_rows"),
    )
    total_cells = col("row_count") * len(EVENT_FIELDS)
    return counts_df.select(
        "row_count",
        "null_cells",
        rounded_percent(
            total_cells - col("null_cells"), total_cells, "decimal(5,2)"
        ).alias("completeness_pct"),
        (col("ids") - col("distinct_ids")).alias("duplicate_orders"),
        rounded_percent("distinct_ids", "ids", "decimal(5,2)").alias("uniqueness_pct"),
        "valid_rows",
        rounded_percent("valid_rows", "row_count", "decimal(5,2)").alias("valid_pct"),
    )


def null_rate_alerts(raw_df: DataFrame, threshold_pct: float = 5) -> DataFrame:
    """Return each ingest date and event field whose null rate exceeds the threshold."""
    null_counts = (count_if(col(name).isNull()).alias(name) for name in EVENT_FIELDS)
    return (
        raw_df.groupBy(to_date("ingested_at").alias("ingest_date"))
        .agg(count("*").alias("row_count"), *null_counts)
        .unpivot(
            ["ingest_date", "row_count"],
            list(EVENT_FIELDS),
            "column_name",
            "null_count",
        )
        .where(col("null_count") * 100 > col("row_count") * threshold_pct)
        .select(
            "ingest_date",
            "column_name",
            "row_count",
            "null_count",
            percent("null_count", "row_count").alias("null_pct"),
        )
    )


def latency_histogram(raw_df: DataFrame) -> DataFrame:
    """Count rows by ingest date and event-to-ingestion latency bucket."""
    latency_micros = micros_between("event_ts", "ingested_at")
    bucket = when(latency_micros.isNull(), "unknown")
    for name, upper_bound in DELAY_BUCKETS.items():
        bucket = bucket.when(latency_micros < to_micros(upper_bound), name)
    return (
        raw_df.groupBy(
            to_date("ingested_at").alias("ingest_date"),
            bucket.otherwise("1d_or_more").alias("delay_bucket"),
        )
        .agg(count("*").alias("row_count"), F.max(latency_micros).alias("longest"))
        .withColumns(
            {
                "share_pct": percent_of_group("row_count", "ingest_date"),
                "max_delay_seconds": col("longest") / 1e6,
            }
        )
        .drop("longest")
    )


def ingest_outages(
    raw_df: DataFrame, gap_threshold: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Return ingestion gaps longer than the threshold, with their delayed event count and catch-up time."""
    # An outage cannot fit inside a threshold-sized time bucket, so only each bucket's min and max are needed.
    buckets_df = raw_df.groupBy(
        interval_index("ingested_at", gap_threshold).alias("slot")
    ).agg(F.min("ingested_at").alias("gap_end"), F.max("ingested_at").alias("last"))
    gaps_df = (
        ordered_groups(materialize(buckets_df), [], ["slot"])
        .measure(gap_start=lag_value("last"))
        .rows
    )
    is_outage = micros_between("gap_start", "gap_end") > to_micros(gap_threshold)
    outages_df = materialize(gaps_df.where(is_outage).select("gap_start", "gap_end"))

    # Join on date so each row is compared only with that day's outages. Salt the key to avoid skew on busy days.
    outage_dates = explode(sequence(to_date("gap_start"), to_date("gap_end")))
    num_salts = get_shuffle_partitions(raw_df.sparkSession)
    salt_values = explode(sequence(lit(0), lit(num_salts - 1)))
    event_ts = col("event_ts")
    ingested_at = col("ingested_at")
    delayed_df = (
        raw_df.select(event_ts, ingested_at, to_date(event_ts).alias("day"))
        .withColumn(
            "salt", pmod(F.hash(event_ts, spark_partition_id()), lit(num_salts))
        )
        .join(
            outages_df.withColumn("day", outage_dates).withColumn("salt", salt_values),
            ["day", "salt"],
        )
        .where((event_ts > col("gap_start")) & (event_ts < col("gap_end")))
        .where(ingested_at >= col("gap_end"))
        .groupBy("gap_start")
        .agg(count("*").alias("held_up"), F.max(ingested_at).alias("caught_up_at"))
    )
    return outages_df.join(delayed_df, "gap_start", "left").select(
        "gap_start",
        "gap_end",
        seconds_between("gap_start", "gap_end").alias("gap_seconds"),
        count_or_zero("held_up").alias("delayed_rows"),
        "caught_up_at",
    )


def column_profile(
    raw_df: DataFrame, columns: Sequence[str] = tuple(TEXT_LIMITS)
) -> DataFrame:
    """Profile each text column: null, blank, padded and distinct counts, length range and most frequent value."""
    value, row_count = col("value"), col("rows")
    value_counts_df = (
        raw_df.unpivot([], list(columns), "column_name", "value")
        .groupBy("column_name", "value")
        .agg(count("*").alias("rows"))
    )
    # A placeholder row per column keeps it in the profile of an empty table without affecting the counts.
    placeholders_df = raw_df.sparkSession.range(1).select(
        explode(lit(list(columns))).alias("column_name")
    )
    is_blank = trim(value) == ""
    most_frequent = F.min(when(value.isNotNull(), struct(-row_count, value, row_count)))
    return (
        value_counts_df.unionByName(placeholders_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            count_or_zero(F.sum(when(value.isNull(), row_count))).alias("null_count"),
            count_or_zero(F.sum(when(is_blank, row_count))).alias("blank_count"),
            count_or_zero(
                F.sum(when(~is_blank & (trim(value) != value), row_count))
            ).alias("padded_count"),
            count(value).alias("distinct_count"),
            F.min(length(value)).alias("min_length"),
            F.max(length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            count_or_zero(most_frequent["rows"]).alias("top_count"),
        )
    )


def amount_and_price_audit(
    staged_df: DataFrame,
    catalog_df: DataFrame,
    min_price_ratio: Decimal = Decimal("0.8"),
) -> DataFrame:
    """Check quantity, price and amount for consistency and against the list price, emitting one row per ``problem``."""
    quantity = col("quantity")
    price = col("unit_price")
    list_price = col("list_price")
    problem_conditions = {
        "bad_quantity": quantity.isNull() | (quantity < 1),
        "missing_price": price.isNull(),
        "amount_mismatch": col("amount") != quantity * price,
        "unknown_product": list_price.isNull(),
        "off_list_price": (price > list_price)
        | (price < list_price * lit(min_price_ratio)),
    }
    problem = explode(
        array(
            *(when(condition, name) for name, condition in problem_conditions.items())
        )
    )
    return (
        join_lookup(
            staged_df, catalog_df.select("product_id", "list_price"), "product_id"
        )
        .select(
            problem.alias("problem"),
            "order_id",
            "event_ts",
            "product_id",
            quantity,
            price,
            "amount",
            list_price,
        )
        .dropna(subset="problem")
    )


def load_summary(stored_df: DataFrame) -> DataFrame:
    """Return row count, distinct orders and total amount per event date and batch partition of the raw store."""
    return stored_df.groupBy("event_date", "batch_id").agg(
        count("*").alias("row_count"),
        count_distinct("order_id").alias("order_count"),
        F.sum("amount").alias("amount_total"),
    )
