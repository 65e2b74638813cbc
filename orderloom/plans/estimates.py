"""Approximate aggregations using bounded-size sketches, for when an exact result is not worth a full shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    explode,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    sequence,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    trunc,
    when,
)

from orderloom.functions.sketches import PRECISION_BITS, distinct_sketch, hash_id
from orderloom.functions.times import week_start
from orderloom.operators.ordered import ordered_groups, row_number
from orderloom.plans.staging import is_successful
from orderloom.sources.scratch import materialize


def daily_customer_sketches(staged_df: DataFrame) -> DataFrame:
    """Build one distinct-customer ``sketch`` per day and category, to be stored and merged later."""
    return (
        _filter_customer_purchases(staged_df)
        .groupBy("order_date", "category")
        .agg(distinct_sketch("user_id").alias("sketch"))
    )


def unique_customers(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct customers per category by day, week, month and all time, using only the daily sketches."""
    period_starts = [
        col("order_date").alias("day"),
        week_start("order_date").alias("week"),
        trunc("order_date", "month").alias("month"),
        lit(None).cast("date").alias("all"),
    ]
    return (
        sketches_df.unpivot(
            ["category", "sketch"], period_starts, "grain", "period_start"
        )
        .groupBy("grain", "period_start", "category")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_customers"))
    )


def amount_quantiles(
    staged_df: DataFrame,
    percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99),
    accuracy: int = 5000,
) -> DataFrame:
    """Estimate amount percentiles per category, with a relative rank error of at most 1 / ``accuracy``."""
    approx_amounts = percentile_approx(
        "amount", [percentile / 100 for percentile in percentiles], accuracy
    )
    return (
        staged_df.where(is_successful())
        .groupBy("category")
        .agg(count("*").alias("row_count"), approx_amounts.alias("approx_amount"))
        .withColumn("percentile", lit(list(percentiles)))
        .select(
            "category", "row_count", inline(arrays_zip("percentile", "approx_amount"))
        )
        .select("category", "percentile", "row_count", "approx_amount")
    )


def heavy_hitters(
    rows: DataFrame,
    columns: Sequence[str] = ("user_id", "product_id", "city"),
    share_pct: float = 1,
) -> DataFrame:
    """Find the values that make up at least ``share_pct`` percent of a string column's non-null values.

    The first pass keeps 200 / ``share_pct`` candidates per column, with no false negatives. The second
    counts only those candidates, so neither pass shuffles all of a column's distinct values.
    """
    candidates = rows.stat.freqItems(list(columns), support=share_pct / 200).first()
    is_candidate = lit(False)
    for name, values in zip(columns, candidates, strict=True):
        is_candidate |= (col("column_name") == name) & col("value").isin(values)
    counts_df = (
        rows.unpivot([], list(columns), "column_name", "value")
        .dropna(subset="value")
        .groupBy("column_name", when(is_candidate, col("value")).alias("item"))
        .agg(count("*").alias("approx_count"))
        .withColumn(
            "cells", F.sum("approx_count").over(Window.partitionBy("column_name"))
        )
    )
    is_heavy_hitter = col("item").isNotNull() & (
        col("approx_count") * 100 >= col("cells") * share_pct
    )
    return counts_df.where(is_heavy_hitter).drop("cells")


def category_overlap(staged_df: DataFrame) -> DataFrame:
    """Estimate customer union and intersection sizes for each category pair, from one theta sketch per category."""
    sketches_df = materialize(
        _filter_customer_purchases(staged_df)
        .where(col("category").isNotNull())
        .groupBy("category")
        .agg(theta_sketch_agg(hash_id("user_id"), PRECISION_BITS).alias("sketch"))
    )
    indexed_df = (
        ordered_groups(sketches_df.select("category"), [], ["category"])
        .measure(place=row_number())
        .rows
    )
    # Pair each category with those before it using an equi-join on row number, which avoids a cross join.
    exploded_df = indexed_df.select(
        col("category").alias("category_b"),
        explode(sequence(lit(1), "place")).alias("place"),
    )
    pairs_df = (
        indexed_df.toDF("category_a", "place")
        .join(exploded_df, "place")
        .where(col("category_a") != col("category_b"))
        .join(sketches_df.toDF("category_a", "sketch_a"), "category_a")
        .join(sketches_df.toDF("category_b", "sketch_b"), "category_b")
    )
    union_size = theta_sketch_estimate(
        theta_union("sketch_a", "sketch_b", PRECISION_BITS)
    )
    intersection_size = theta_sketch_estimate(
        theta_intersection("sketch_a", "sketch_b")
    )
    return pairs_df.select(
        "category_a",
        "category_b",
        union_size.alias("approx_either"),
        least(intersection_size, union_size).alias("approx_both"),
    )


def _filter_customer_purchases(staged_df: DataFrame) -> DataFrame:
    return staged_df.where(is_successful() & col("user_id").isNotNull())
