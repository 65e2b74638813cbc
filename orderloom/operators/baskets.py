"""Exact shared-buyer counts for product pairs, without expanding the largest baskets into pairs.

The pair count is quadratic in basket size, and a guest checkout account covers nearly the whole
catalogue. Only narrow baskets (at most ``NARROW_BASKET`` products) are therefore expanded into pairs.
Larger (wide) accounts are still counted exactly, by intersecting per-product bitmasks of wide buyers
for each candidate pair.

A pair that appears in no narrow basket can still qualify through wide accounts alone. If it needs r
buyers, at least one is outside the product's r - 1 widest, so only the remaining accounts are searched
for candidates (prefix filtering; Chaudhuri et al., "A Primitive Operator for Similarity Joins", 2006).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftright,
    sort_array,
    xxhash64,
)

from orderloom.functions.numbers import count_or_zero
from orderloom.operators.ordered import ordered_groups, row_number, top_per_group
from orderloom.session import get_shuffle_partitions
from orderloom.sources.scratch import materialize

# Maximum number of products in a basket that is expanded into pairs.
NARROW_BASKET = 128

_PAIR_KEYS = ["product_id", "other_product_id"]
_BLOCK_KEYS = ["account", "block"]
_SALTED_PRODUCT_KEYS = ["product_id", "lane"]


class Baskets:
    """Distinct customer-product purchases, built from rows with a ``user_id`` and a ``product_id``."""

    def __init__(self, rows: DataFrame) -> None:
        self._tasks = get_shuffle_partitions(rows.sparkSession)
        self.purchases = materialize(
            rows.select("user_id", "product_id").dropna().distinct()
        )
        self.widths = materialize(
            self.purchases.groupBy("user_id").agg(count("*").alias("width"))
        )
        wide_accounts = self.widths.where(col("width") > NARROW_BASKET)
        # Assign consecutive ids, widest first, so the bitmasks are densely packed and the id doubles as the rank.
        ranked_accounts = (
            ordered_groups(wide_accounts, [], [-col("width"), "user_id"])
            .measure(account=row_number())
            .rows
        )
        self._mask_words = wide_accounts.count() // 64 + 1
        self._wide = materialize(
            self.purchases.join(ranked_accounts, "user_id").select(
                "account", "width", "product_id"
            )
        )
        self.buyers = materialize(
            self.purchases.join(wide_accounts, "user_id", "left")
            .groupBy("product_id")
            .agg(count("*").alias("buyers"), count("width").alias("wide_buyers"))
        )
        self._narrow_pairs = self._count_pairs(
            self.purchases.join(wide_accounts, "user_id", "left_anti")
        )

    def pairs_sharing(self, required: DataFrame) -> DataFrame:
        """Return the (``product_id``, ``other_product_id``) pairs with enough ``shared`` buyers.

        ``required`` is :attr:`buyers` plus a ``required`` column with each product's threshold, which must
        be at least 1. Each pair is checked against the threshold of its ``product_id``.
        """
        candidates = (
            self._narrow_pairs.unionByName(
                self._wide_partners(required).withColumn("shared", lit(0))
            )
            .groupBy(*_PAIR_KEYS)
            .agg(F.sum("shared").alias("shared"))
            .join(required, "product_id")
            .where(col("shared") + col("wide_buyers") >= col("required"))
        )
        pair_counts = self._add_wide_buyers(
            candidates.select(*_PAIR_KEYS, "required", "shared")
        )
        return pair_counts.where(col("shared") >= col("required")).drop("required")

    def top_partners(self, k: int, min_shared: int) -> DataFrame:
        """Return each product's top k co-purchased products by ``shared`` buyers, ranked in ``partner_rank``."""
        sort_keys = [desc("shared"), "other_product_id"]
        # Wide accounts only increase counts, so the k-th highest narrow count is a lower bound for the top k.
        top_narrow_pairs = top_per_group(
            self._narrow_pairs, ["product_id"], sort_keys, k, "place"
        )
        lower_bounds = top_narrow_pairs.where(col("place") == k).select(
            "product_id", col("shared").alias("mark")
        )
        required = self.buyers.join(lower_bounds, "product_id", "left").withColumn(
            "required", greatest("mark", lit(min_shared))
        )
        pairs = self.pairs_sharing(materialize(required))
        return top_per_group(pairs, ["product_id"], sort_keys, k, "partner_rank")

    def _count_pairs(self, narrow_purchases: DataFrame) -> DataFrame:
        """Count shared buyers per product pair in narrow baskets, returning each pair in both directions."""
        baskets = (
            narrow_purchases.repartition(self._tasks, "user_id")
            .groupBy("user_id")
            .agg(sort_array(collect_list("product_id")).alias("basket"))
        )
        preceding_products = F.slice("basket", 1, col("place"))
        counts = materialize(
            baskets.select("basket", posexplode("basket").alias("place", "product_id"))
            .select("product_id", explode(preceding_products).alias("other_product_id"))
            .groupBy(*_PAIR_KEYS)
            .agg(count("*").alias("shared"))
        )
        return counts.union(counts.select("other_product_id", "product_id", "shared"))

    def _wide_partners(self, required: DataFrame) -> DataFrame:
        """Return a superset of the pairs that qualify through wide accounts alone. May contain duplicates."""
        eligible_purchases = self._wide.join(
            required.where(col("wide_buyers") >= col("required")), "product_id"
        )
        ranked_purchases = (
            ordered_groups(eligible_purchases, ["product_id"], ["account"])
            .measure(place=row_number())
            .rows
        )
        probes = ranked_purchases.where(col("place") >= col("required"))
        # Hash each account's products into blocks to distribute its join across the cluster.
        n_blocks = ceil(col("width") / NARROW_BASKET)
        probe_blocks = probes.select(
            "account",
            "product_id",
            pmod(xxhash64("product_id"), n_blocks).alias("block"),
        )
        partners = self._wide.join(
            probe_blocks.select(*_BLOCK_KEYS).distinct(), "account"
        ).select(*_BLOCK_KEYS, col("product_id").alias("other_product_id"))
        candidates = probe_blocks.repartition(self._tasks, *_BLOCK_KEYS).join(
            partners.repartition(self._tasks, *_BLOCK_KEYS), _BLOCK_KEYS
        )
        return candidates.where(col("product_id") != col("other_product_id")).select(
            *_PAIR_KEYS
        )

    def with_masks(self, pairs: DataFrame) -> DataFrame:
        """Left-join each pair to every ``word`` and ``mask`` of its first product's wide-buyer bitmask.

        Every pair appears at least once. The join fans out, so it is salted by mask word to avoid skew
        on popular products.
        """
        n_salts = min(4 * self._tasks, self._mask_words)
        masks = self._masks().withColumn("lane", (col("word") % n_salts).cast("int"))
        salted_pairs = pairs.withColumn(
            "lane", explode(sequence(lit(0), lit(n_salts - 1)))
        )
        return (
            salted_pairs.repartition(self._tasks, *_SALTED_PRODUCT_KEYS)
            .join(masks, _SALTED_PRODUCT_KEYS, "left")
            .drop("lane")
        )

    def _masks(self) -> DataFrame:
        return self._wide.groupBy(
            "product_id", shiftright("account", 6).alias("word")
        ).agg(expr("bit_or(shiftleft(1L, int(account % 64)))").alias("mask"))

    def _add_wide_buyers(self, pairs: DataFrame) -> DataFrame:
        """Add the wide accounts that bought both products to each pair's ``shared`` count, 64 accounts at a time."""
        shared_wide_buyers = bit_count(col("mask").bitwiseAND(col("other_mask")))
        return (
            self.with_masks(pairs)
            .join(
                self._masks().toDF("other_product_id", "word", "other_mask"),
                ["other_product_id", "word"],
                "left",
            )
            .groupBy(*pairs.drop("shared").columns)
            .agg(
                (F.max("shared") + count_or_zero(F.sum(shared_wide_buyers))).alias(
                    "shared"
                )
            )
        )
