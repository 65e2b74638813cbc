"""Distribution drift between each ingest day and a trailing baseline, to detect issues that data tests miss.

The input is scanned once and aggregated to counts per column, value and day. Shares are compared as integers
over a common denominator, so equal shares give a distance of exactly 0 regardless of row count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    date_from_unix_date,
    explode,
    greatest,
    inline,
    lit,
    sequence,
    struct,
    to_date,
    unix_date,
    when,
)

from orderloom.functions.numbers import count_or_zero, ratio
from orderloom.operators.joins import join_lookup
from orderloom.operators.ordered import ordered_groups, running_sum
from orderloom.sources.scratch import materialize

TEXT_COLUMNS = ("product_id", "category", "status", "city", "payment_method")
NUMBER_COLUMNS = ("quantity", "unit_price", "amount")
BASELINE_DAYS = 28

_COMPARISON_COLUMNS = ("day", "column_name", "row_count", "baseline_count")


def value_drift(
    staged_df: DataFrame,
    baseline_days: int = BASELINE_DAYS,
    texts: Sequence[str] = TEXT_COLUMNS,
    numbers: Sequence[str] = NUMBER_COLUMNS,
) -> DataFrame:
    """Compute the ``distance`` (0 to 1) between each column's distribution on an ingest day and its baseline.

    The baseline is the preceding ``baseline_days`` calendar days. Text columns use total variation distance;
    numeric columns are rounded to two decimals and use Kolmogorov-Smirnov distance. Nulls are ignored,
    and a row is returned only if both the day and its baseline have values.
    """
    if baseline_days < 1:
        raise ValueError("the baseline needs at least one day")
    counts_df = materialize(_count_daily_values(staged_df, texts, numbers))
    daily_df = counts_df.groupBy("day", "column_name").agg(
        F.sum("on_day").alias("row_count")
    )
    with_baseline_df = daily_df.withColumn(
        "baseline_count", _sum_preceding_days("row_count", baseline_days, "column_name")
    )
    totals_df = materialize(with_baseline_df.where(col("baseline_count") > 0))
    distance_dfs = [
        _total_variation(counts_df.dropna(subset="text"), totals_df, baseline_days),
        _kolmogorov_smirnov(
            counts_df.dropna(subset="number"), totals_df, baseline_days
        ),
    ]
    return DataFrame.unionByName(*distance_dfs).select(
        date_from_unix_date("day").alias("ingest_date"),
        "column_name",
        "row_count",
        "baseline_count",
        ratio("gap", _exact_product("row_count", "baseline_count")).alias("distance"),
    )


def _count_daily_values(
    staged_df: DataFrame, texts: Sequence[str], numbers: Sequence[str]
) -> DataFrame:
    """Count the occurrences of each ``text`` or ``number`` value per column and day."""

    def build_struct(name: str, text: Column, number: Column) -> Column:
        value_fields = text.cast("string").alias("text"), number.cast(
            "decimal(18,2)"
        ).alias("number")
        return struct(lit(name).alias("column_name"), *value_fields)

    structs = [build_struct(name, col(name), lit(None)) for name in texts]
    structs += [build_struct(name, lit(None), col(name)) for name in numbers]
    unpivoted_df = staged_df.select(
        unix_date(to_date("ingested_at")).alias("day"), inline(array(*structs))
    )
    non_null_df = unpivoted_df.dropna(how="all", subset=["text", "number"])
    return non_null_df.groupBy(*unpivoted_df.columns).agg(count("*").alias("on_day"))


def _total_variation(
    counts_df: DataFrame, totals_df: DataFrame, baseline_days: int
) -> DataFrame:
    """Sum the positive share deltas. They balance the negative ones, so only values seen that day are needed."""
    frequencies_df = counts_df.withColumn(
        "in_baseline",
        _sum_preceding_days("on_day", baseline_days, "column_name", "text"),
    )
    return (
        _compute_share_deltas(frequencies_df, totals_df)
        .groupBy(*_COMPARISON_COLUMNS)
        .agg(F.sum(greatest("gain", lit(0))).alias("gap"))
    )


def _kolmogorov_smirnov(
    counts_df: DataFrame, totals_df: DataFrame, baseline_days: int
) -> DataFrame:
    """Find the maximum absolute cumulative share delta over day and baseline values, slicing high-cardinality days."""
    day_offset = col("age")
    # Colocate all days of a value first, so the exploded rows are aggregated without being shuffled.
    exploded_df = counts_df.repartition("column_name", "number").withColumn(
        "age", explode(sequence(lit(0), lit(baseline_days)))
    )
    frequencies_df = exploded_df.groupBy(
        "column_name", "number", (col("day") + day_offset).alias("day")
    ).agg(
        count_or_zero(F.sum(when(day_offset == 0, col("on_day")))).alias("on_day"),
        count_or_zero(F.sum(when(day_offset > 0, col("on_day")))).alias("in_baseline"),
    )
    sorted_deltas = ordered_groups(
        materialize(_compute_share_deltas(frequencies_df, totals_df)),
        ["day", "column_name"],
        ["number"],
    )
    cumulative_df = sorted_deltas.measure(gain_so_far=running_sum("gain")).rows
    return cumulative_df.groupBy(*_COMPARISON_COLUMNS).agg(
        F.max(F.abs("gain_so_far")).alias("gap")
    )


def _compute_share_deltas(frequencies_df: DataFrame, totals_df: DataFrame) -> DataFrame:
    """Compute each value's daily share minus its baseline share, scaled by both totals, for days in ``totals_df``."""
    join_key = concat_ws(":", "day", "column_name").alias("comparison")
    joined_df = join_lookup(
        frequencies_df.select("*", join_key),
        totals_df.select(join_key, "row_count", "baseline_count"),
        "comparison",
    )
    delta = _exact_product("on_day", "baseline_count") - _exact_product(
        "in_baseline", "row_count"
    )
    return (
        joined_df.dropna(subset="row_count")
        .withColumn("gain", delta)
        .drop("comparison", "on_day", "in_baseline")
    )


def _sum_preceding_days(count_col: str, days: int, *keys: str) -> Column:
    """Sum a count over the preceding days, excluding the current day. Each group has at most one row per day."""
    return count_or_zero(
        F.sum(count_col).over(
            Window.partitionBy(*keys).orderBy("day").rangeBetween(-days, -1)
        )
    )


def _exact_product(left_col: str, right_col: str) -> Column:
    """Multiply two counts as decimals, since the exact product may overflow 64 bits."""
    return col(left_col).cast("decimal(18,0)") * col(right_col).cast("decimal(18,0)")
