"""Product revenue, pricing and affinity queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderloom.functions.times import Period
from orderloom.plans import products
from orderloom.queries import season
from orderloom.queries.inputs import staged_orders


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products by revenue contribution (ABC analysis)."""
    return products.classify_products_abc(staged_orders(spark, data_dir))


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each product's price periods, such as discounts and price increases, from placed orders."""
    return products.price_history(staged_orders(spark, data_dir))


def smoothed_product_demand(
    spark: SparkSession,
    data_dir: str,
    first: date = season.FIRST_DAY,
    last: date = season.LAST_FULL_DAY,
) -> DataFrame:
    """Smooth each product's daily order counts, weighting recent days most heavily."""
    return products.smoothed_demand(staged_orders(spark, data_dir), Period(first, last))


def products_bought_together(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Return, for each product, the top ``k`` other products purchased by the same customers."""
    return products.frequently_bought_together(staged_orders(spark, data_dir), k)


def product_affinity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into connected components, linking products that share many buyers."""
    return products.affinity_groups(staged_orders(spark, data_dir))


def product_journey_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by PageRank over the graph of customers' consecutive purchases."""
    return products.rank_by_purchase_pagerank(staged_orders(spark, data_dir))
