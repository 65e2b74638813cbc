"""Product analytics on staged orders: ABC classification, price history, demand and co-purchase affinity."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    floor,
    greatest,
    inline,
    lag,
    lit,
    map_from_entries,
    min_by,
    struct,
    transform,
    try_element_at,
    when,
)

from orderloom.functions.numbers import count_or_zero, percent, ratio
from orderloom.functions.times import Period
from orderloom.operators.baskets import Baskets
from orderloom.operators.graph import connected_components, page_rank
from orderloom.operators.ordered import (
    lead_value,
    group_sum,
    ordered_groups,
    row_number,
    running_sum,
)
from orderloom.plans.staging import is_successful
from orderloom.sources.scratch import materialize


def classify_products_abc(
    staged_df: DataFrame, a_pct: int = 80, b_pct: int = 95
) -> DataFrame:
    """Classify each product as A, B or C by the cumulative revenue share of higher-ranked products."""
    products_df = materialize(
        staged_df.where(is_successful() & col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.sum("amount").alias("revenue"))
    )
    ranked = ordered_groups(products_df, [], [-col("revenue"), "product_id"]).measure(
        revenue_position=row_number(),
        so_far=running_sum("revenue"),
        total=group_sum("revenue"),
    )
    preceding_x100 = (col("so_far") - col("revenue")) * 100
    total = col("total")
    return ranked.rows.select(
        "product_id",
        "revenue",
        "revenue_position",
        percent("so_far", total).alias("cumulative_share_pct"),
        when(preceding_x100 < total * a_pct, "A")
        .when(preceding_x100 < total * b_pct, "B")
        .otherwise("C")
        .alias("abc_class"),
    )


def price_history(staged_df: DataFrame) -> DataFrame:
    """Return each product's constant-price periods. The daily price is the one with the most placed orders."""
    modal_price = min_by("unit_price", struct(-col("orders"), "unit_price"))
    daily_prices_df = (
        _filter_placed_orders(staged_df)
        .where(col("unit_price").isNotNull())
        .groupBy("product_id", "order_date", "unit_price")
        .agg(count_distinct("order_id").alias("orders"))
        .groupBy("product_id", "order_date")
        .agg(modal_price.alias("unit_price"))
    )
    product_window = Window.partitionBy("product_id").orderBy("order_date")
    return (
        daily_prices_df.withColumn(
            "change", col("unit_price") - lag("unit_price").over(product_window)
        )
        .withColumn("period", count_if(col("change") != 0).over(product_window))
        .groupBy("product_id", "period")
        .agg(
            F.min("order_date").alias("first_date"),
            F.max("order_date").alias("last_date"),
            F.min("unit_price").alias("unit_price"),
            count("*").alias("days_observed"),
            min_by("change", "order_date").alias("price_change"),
        )
        .drop("period")
    )


def smoothed_demand(
    staged_df: DataFrame, period: Period, alpha: float = 0.1
) -> DataFrame:
    """Return each product's placed order count for every day of the period, with its exponential moving average."""
    series_df = (
        _filter_placed_orders(staged_df)
        .where(period.covers("event_ts"))
        .groupBy("product_id", "order_date")
        .agg(count_distinct("order_id").alias("orders"))
        .groupBy("product_id")
        # The map is bounded: at most one entry per day of the period.
        .agg(
            map_from_entries(collect_list(struct("order_date", "orders"))).alias(
                "by_date"
            )
        )
        .withColumn(
            "counts",
            transform(period.dates(), lambda day: count_or_zero(col("by_date")[day])),
        )
    )

    def append_ema(acc: Column, order_count: Column) -> Column:
        ema = alpha * order_count + (1 - alpha) * try_element_at(acc, lit(-1))
        return array_append(acc, coalesce(ema, order_count))

    ema_values = aggregate("counts", array().cast("array<double>"), append_ema)
    daily_demand = arrays_zip(
        period.dates().alias("order_date"),
        col("counts").alias("order_count"),
        ema_values.alias("smoothed"),
    )
    return series_df.select("product_id", inline(daily_demand))


def frequently_bought_together(
    staged_df: DataFrame, k: int = 10, min_shared_buyers: int = 2
) -> DataFrame:
    """Return each product's top k co-purchased products by shared buyer count, with confidence and lift."""
    baskets = Baskets(staged_df.where(is_successful()))
    buyer_counts_df = baskets.buyers.select("product_id", "buyers")
    confidence = ratio("shared", "buyers")
    return (
        baskets.top_partners(k, min_shared_buyers)
        .join(buyer_counts_df, "product_id")
        .join(
            buyer_counts_df.toDF("other_product_id", "other_buyers"), "other_product_id"
        )
        .select(
            "product_id",
            "other_product_id",
            col("shared").alias("shared_customers"),
            "partner_rank",
            confidence.alias("confidence"),
            (confidence / ratio("other_buyers", lit(baskets.widths.count()))).alias(
                "lift"
            ),
        )
    )


def affinity_groups(
    staged_df: DataFrame, min_shared_buyers: int = 3, min_overlap_pct: int = 15
) -> DataFrame:
    """Group products by connected component of the co-purchase graph.

    Two products are linked if they meet both the minimum shared buyer count and the minimum buyer
    overlap (Jaccard similarity, as a percentage). A group is identified by its lowest product id.
    """
    baskets = Baskets(staged_df.where(is_successful()))
    buyer_counts_df = baskets.buyers.select("product_id", "buyers")
    # A pair's buyer union is at least as large as either buyer set, giving a per-product lower bound on shared buyers.
    lower_bound = greatest(
        floor(col("buyers") * min_overlap_pct / 100), lit(min_shared_buyers)
    )
    union_size = col("buyers") + col("other_buyers") - col("shared")
    edges_df = materialize(
        baskets.pairs_sharing(baskets.buyers.withColumn("required", lower_bound))
        .join(buyer_counts_df, "product_id")
        .join(
            buyer_counts_df.toDF("other_product_id", "other_buyers"), "other_product_id"
        )
        .where(col("shared") * 100 >= union_size * min_overlap_pct)
        .select(
            col("product_id").alias("source"), col("other_product_id").alias("target")
        )
    )
    components_df = connected_components(edges_df).toDF("product_id", "root")
    degrees_df = edges_df.groupBy(col("source").alias("product_id")).agg(
        count("*").alias("links")
    )
    non_root_counts_df = components_df.groupBy(col("root").alias("group_id")).agg(
        count("*").alias("others")
    )
    return (
        buyer_counts_df.join(degrees_df, "product_id", "left")
        .join(components_df, "product_id", "left")
        .withColumn("group_id", coalesce("root", "product_id"))
        .join(non_root_counts_df, "group_id", "left")
        .select(
            "product_id",
            "group_id",
            (count_or_zero("others") + 1).alias("group_size"),
            count_or_zero("links").alias("link_count"),
        )
    )


def rank_by_purchase_pagerank(staged_df: DataFrame, iterations: int = 20) -> DataFrame:
    """Score products by PageRank over the transitions between each customer's consecutive purchases."""
    purchases_df = materialize(
        staged_df.where(
            is_successful() & col("user_id").isNotNull() & col("product_id").isNotNull()
        )
        .groupBy("user_id", "order_id", "product_id")
        .agg(F.min("event_ts").alias("bought_at"))
    )
    purchase_sequences = ordered_groups(
        purchases_df, ["user_id"], ["bought_at", "order_id", "product_id"]
    )
    edges_df = materialize(
        purchase_sequences.measure(target=lead_value("product_id"))
        .rows.where(col("target") != col("product_id"))
        .groupBy(col("product_id").alias("source"), "target")
        .agg(count("*").alias("weight"))
    )
    nodes_df = materialize(
        purchases_df.select(col("product_id").alias("node")).distinct()
    )
    in_weights_df = edges_df.groupBy(col("target").alias("node")).agg(
        F.sum("weight").alias("incoming")
    )
    out_weights_df = edges_df.groupBy(col("source").alias("node")).agg(
        F.sum("weight").alias("outgoing")
    )
    return (
        page_rank(nodes_df, edges_df, iterations)
        .join(in_weights_df, "node", "left")
        .join(out_weights_df, "node", "left")
        .select(
            col("node").alias("product_id"),
            count_or_zero("incoming").alias("in_weight"),
            count_or_zero("outgoing").alias("out_weight"),
            "score",
        )
    )


def _filter_placed_orders(staged_df: DataFrame) -> DataFrame:
    return staged_df.where((col("status") == "placed") & col("product_id").isNotNull())
