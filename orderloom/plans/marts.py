"""The three core marts built from enriched orders.

Order counts are distinct, while amounts and statuses are aggregated over all rows. Duplicate rows therefore
inflate revenue and can push a rate above 100%; the uniqueness test reports them. Spark shuffles a distinct
count on both the grouping key and the counted value, so a skewed city or product does not end up in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, desc_nulls_first, when

from orderloom.functions.numbers import mean_money, money_or_zero, rounded_percent
from orderloom.operators.ordered import with_rank
from orderloom.schema import STATUSES
from orderloom.sources.scratch import materialize

DAILY_REVENUE_KEYS = ("order_date", "city", "category")
PRODUCT_KEYS = ("product_id", "product_name", "category")

# All grouping key columns used by the three core marts.
MART_KEYS = (
    "order_date",
    "city",
    "category",
    "payment_type",
    "value_bucket",
    "product_id",
    "product_name",
)


def daily_revenue(enriched_df: DataFrame) -> DataFrame:
    """Aggregate orders, customers, revenue and units from successful rows by day, city and category."""
    return (
        enriched_df.where("is_successful")
        .groupBy(*DAILY_REVENUE_KEYS)
        .agg(
            count_distinct("order_id").alias("total_orders"),
            count_distinct("user_id").alias("unique_customers"),
            F.sum("amount").alias("gross_revenue"),
            mean_money("amount").alias("avg_order_value"),
            F.sum("quantity").alias("total_units_sold"),
            count_if("is_high_value").alias("high_value_orders"),
        )
    )


def order_funnel(enriched_df: DataFrame) -> DataFrame:
    """Compute status counts, rates and net revenue by day, city, payment type and value bucket.

    This is a status distribution. To track orders through each step, see ``lifecycle.ordered_funnel``.
    """
    group_keys = ["order_date", "city", "payment_type", "value_bucket"]
    counts_df = enriched_df.groupBy(*group_keys).agg(
        count_distinct("order_id").alias("total_orders"),
        *(count_if(col("status") == status).alias(status) for status in STATUSES),
        F.sum(when(col("is_successful"), col("amount"))).alias("earned"),
    )
    return counts_df.select(
        *group_keys,
        "total_orders",
        *STATUSES,
        rounded_percent("delivered", "total_orders").alias("delivery_rate_pct"),
        rounded_percent("cancelled", "total_orders").alias("cancellation_rate_pct"),
        money_or_zero("earned").alias("net_revenue"),
    )


def product_stats(enriched_df: DataFrame) -> DataFrame:
    """Aggregate volume, revenue and cancellations by product. A renamed product has one row per name."""
    is_successful = col("is_successful")
    successful_amount = when(is_successful, col("amount"))
    return (
        enriched_df.groupBy(*PRODUCT_KEYS)
        .agg(
            count_distinct("order_id").alias("total_orders"),
            money_or_zero(F.sum(successful_amount)).alias("total_revenue"),
            F.sum(when(is_successful, col("quantity")).otherwise(0)).alias(
                "total_units_sold"
            ),
            mean_money(successful_amount).alias("avg_order_value"),
            count_if(~is_successful).alias("cancelled_orders"),
        )
        .withColumn(
            "cancellation_rate_pct", rounded_percent("cancelled_orders", "total_orders")
        )
    )


def rank_by_revenue(stats_df: DataFrame) -> DataFrame:
    """Add each product's ``revenue_rank`` among all products."""
    return with_rank(stats_df, "revenue_rank", [], -col("total_revenue"), PRODUCT_KEYS)


def rank_within_category(stats_df: DataFrame) -> DataFrame:
    """Add each product's ``category_revenue_rank``."""
    return with_rank(
        stats_df,
        "category_revenue_rank",
        ["category"],
        -col("total_revenue"),
        PRODUCT_KEYS,
    )


def top_products(enriched_df: DataFrame) -> DataFrame:
    """Return metrics for every product with its revenue rank, overall and within its category."""
    return rank_within_category(
        rank_by_revenue(materialize(product_stats(enriched_df)))
    )


def sort_by_date_and_measure(
    mart_df: DataFrame, measure: str, date_column: str = "order_date"
) -> DataFrame:
    """Sort for presentation by date, then by measure, both descending with nulls first."""
    return mart_df.orderBy(desc_nulls_first(date_column), desc_nulls_first(measure))
