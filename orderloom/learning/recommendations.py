"""Product recommendations by implicit-feedback matrix factorisation (Hu, Koren and Volinsky, 2008)."""

from datetime import datetime
from functools import reduce

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, desc, greatest, inline, lit, log2

from orderloom.functions.times import timestamp_literal
from orderloom.operators.joins import join_lookup
from orderloom.operators.ordered import ordered_groups, row_number, top_per_group
from orderloom.plans.staging import is_successful
from orderloom.session import get_shuffle_partitions
from orderloom.sources.scratch import materialize
from orderloom.sources.tables import empty_dataframe

_ALS_PARAMS = {"rank": 40, "alpha": 30.0, "regParam": 1.0, "maxIter": 8, "seed": 0}


def recommend_products(staged: DataFrame, cutoff: datetime, k: int = 10) -> DataFrame:
    """Recommend the top k unpurchased products for each customer with a purchase before the cutoff.

    The model trains on all purchases before the cutoff and uses no later data. Cost scales with the
    number of purchases, not the number of product pairs per basket. The result is the exact top k by
    predicted preference, and ``score`` is that preference clipped to a minimum of 0.
    """
    history = staged.where(
        is_successful() & (col("event_ts") < timestamp_literal(cutoff))
    )
    purchases = materialize(history.select("user_id", "product_id").dropna().distinct())
    if purchases.isEmpty():
        return empty_dataframe(
            staged.sparkSession,
            "user_id string, rec_rank int, product_id string, score double",
        )
    customers = _build_key_index(purchases, "user_id", "user")
    products = _build_key_index(purchases, "product_id", "item").drop("count")
    indexed_purchases = join_lookup(
        join_lookup(purchases, customers, "user_id"), products, "product_id"
    )
    ratings = materialize(
        indexed_purchases.select("user", "item", lit(1.0).alias("rating"))
    )

    num_blocks = get_shuffle_partitions(staged.sparkSession)
    als = ALS(
        implicitPrefs=True,
        numUserBlocks=num_blocks,
        numItemBlocks=num_blocks,
        **_ALS_PARAMS
    )
    # Repartition and sort by key so that training on the same purchases is deterministic.
    model = als.fit(
        ratings.repartition(num_blocks, "user").sortWithinPartitions("user", "item")
    )

    # Request count + k candidates so that k remain after excluding purchased products. Round up to
    # a power of two to limit the number of recommendForUserSubset calls.
    num_candidates = (2 ** ceil(log2(col("count") + k))).cast("int")
    candidate_dfs = (
        model.recommendForUserSubset(
            customers.where(num_candidates == num_items), num_items
        )
        for (num_items,) in customers.select(num_candidates).distinct().collect()
    )
    candidates = materialize(reduce(DataFrame.union, candidate_dfs)).select(
        "user", inline("recommendations")
    )
    unpurchased = candidates.join(ratings, ["user", "item"], "left_anti")
    top_k = top_per_group(
        unpurchased, ["user"], [desc("rating"), "item"], k, "rec_rank"
    ).join(customers, "user")
    recommendations = join_lookup(top_k, products, "item")
    return recommendations.select(
        "user_id", "rec_rank", "product_id", greatest("rating", lit(0.0)).alias("score")
    )


def _build_key_index(purchases: DataFrame, key: str, index_col: str) -> DataFrame:
    """Return each distinct key with its purchase ``count`` and an integer index assigned in key order."""
    indexed = ordered_groups(
        materialize(purchases.groupBy(key).count()), [], [key]
    ).measure(**{index_col: row_number()})
    return materialize(indexed.rows.withColumn(index_col, col(index_col).cast("int")))
