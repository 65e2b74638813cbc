"""Order anomaly scores for fraud and error review, based on deviation from customer and product baselines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    avg,
    coalesce,
    col,
    count,
    desc,
    greatest,
    lit,
    sqrt,
    struct,
    try_divide,
    var_pop,
)

from orderloom.operators.joins import join_lookup
from orderloom.operators.ordered import first_per_group
from orderloom.sources.scratch import materialize

# Weight of the prior, as a pseudo-count of orders, when blended with a customer's or product's history.
PRIOR_ORDERS = 5

# Standard deviation floor in log units (about 10%), so that ordinary discounts are not flagged.
MIN_STDDEV = 0.1

SIGNALS = ("spend", "price", "quantity", "arithmetic")


def order_anomaly_scores(
    staged: DataFrame,
    profiles: DataFrame,
    catalog: DataFrame,
    review_threshold: float = 5.0,
) -> DataFrame:
    """Return the most anomalous version of each order, with four z-scores:

    * ``spend_z``: amount vs. the customer's other orders, with the membership tier as the prior;
    * ``price_z``: unit price vs. the product's other orders, with the list price as the prior;
    * ``quantity_z``: quantity vs. the product's other orders, with the membership tier as the prior;
    * ``arithmetic_z``: amount vs. quantity times unit price.

    Baselines use each order's first event. An event resent with different details is a separate version.
    A z-score that cannot be computed is 0. ``score`` is the Euclidean norm of the z-scores, ``main_reason``
    names the largest in magnitude, and ``needs_review`` is true when ``score`` is at least ``review_threshold``.
    """
    detail_cols = ["user_id", "product_id", "quantity", "unit_price", "amount"]
    versions = staged.groupBy("order_id", *detail_cols).agg(
        F.min("event_ts").alias("event_ts")
    )
    # asinh behaves like a log transform but is also defined for zero and negative values.
    orders = materialize(
        versions.transform(
            join_lookup, profiles.select("user_id", "membership"), "user_id"
        )
        .fillna({"membership": ""})
        .withColumns(
            {
                "spent": asinh("amount"),
                "price": asinh("unit_price"),
                "units": asinh("quantity"),
            }
        )
    )
    first_events = materialize(
        first_per_group(orders, ["order_id"], ["event_ts", *detail_cols])
    )
    enriched = join_lookup(
        _with_baseline_stats(orders, first_events),
        catalog.select("product_id", "list_price"),
        "product_id",
    )

    mean_price = try_divide("product_price.total", "product_price.count")
    price_prior = struct(
        coalesce(asinh("list_price"), mean_price).alias("mean"),
        lit(0.0).alias("variance"),
    )
    z_scores = {
        "spend": _leave_one_out_z_score(
            col("spent"), col("customer_spent"), col("usual_spent")
        ),
        "price": _leave_one_out_z_score(
            col("price"), col("product_price"), price_prior
        ),
        "quantity": _leave_one_out_z_score(
            col("units"), col("product_units"), col("usual_units")
        ),
        "arithmetic": (col("spent") - asinh(col("quantity") * col("unit_price")))
        / MIN_STDDEV,
    }
    with_z_scores = enriched.select(
        "order_id",
        col("event_ts").alias("ordered_at"),
        *detail_cols,
        *(coalesce(z_scores[name], lit(0.0)).alias(f"{name}_z") for name in SIGNALS),
    )
    score = sqrt(sum(col(f"{name}_z") ** 2 for name in SIGNALS))
    magnitudes = (
        struct(F.abs(f"{name}_z").alias("size"), lit(name).alias("signal"))
        for name in SIGNALS
    )
    scored = with_z_scores.withColumns(
        {
            "score": score,
            "main_reason": greatest(*magnitudes)["signal"],
            "needs_review": score >= review_threshold,
        }
    )
    return first_per_group(
        scored, ["order_id"], [desc("score"), "ordered_at", *detail_cols]
    )


def _with_baseline_stats(versions: DataFrame, orders: DataFrame) -> DataFrame:
    """Join customer, product and membership tier statistics computed from ``orders`` onto each version."""
    customer_stats = orders.groupBy("user_id").agg(
        _moments("spent").alias("customer_spent")
    )
    product_stats = orders.groupBy("product_id").agg(
        _moments("price").alias("product_price"),
        _moments("units").alias("product_units"),
    )
    membership_stats = orders.groupBy("membership").agg(
        _mean_and_variance("spent").alias("usual_spent"),
        _mean_and_variance("units").alias("usual_units"),
    )
    return (
        versions.transform(join_lookup, materialize(customer_stats), "user_id")
        .transform(join_lookup, materialize(product_stats), "product_id")
        .transform(join_lookup, materialize(membership_stats), "membership")
    )


def _moments(col_name: str) -> Column:
    value = col(col_name)
    return struct(
        count(value).alias("count"),
        F.sum(value).alias("total"),
        F.sum(value**2).alias("squares"),
    )


def _mean_and_variance(col_name: str) -> Column:
    return struct(avg(col_name).alias("mean"), var_pop(col_name).alias("variance"))


def _leave_one_out_z_score(value: Column, group_stats: Column, prior: Column) -> Column:
    """Compute a z-score against prior-smoothed group statistics, excluding the value so it cannot bias them."""
    n_others = coalesce(group_stats["count"] - 1, lit(0))
    total = coalesce(group_stats["total"] - value, lit(0.0))
    sum_squares = coalesce(group_stats["squares"] - value**2, lit(0.0))
    mean = (total + PRIOR_ORDERS * prior["mean"]) / (n_others + PRIOR_ORDERS)
    sum_squared_deviations = sum_squares - 2 * mean * total + n_others * mean**2
    variance = (sum_squared_deviations + PRIOR_ORDERS * prior["variance"]) / (
        n_others + PRIOR_ORDERS
    )
    return (value - mean) / sqrt(greatest(variance, lit(MIN_STDDEV**2)))
