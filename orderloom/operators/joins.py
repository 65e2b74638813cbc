"""Join helpers for null and skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from orderloom.session import get_shuffle_partitions

# Broadcast threshold for lookup tables. Size is estimated from the rows as strings plus a per-row overhead.
BROADCAST_BYTES = 32 * 2**20
_BYTES_PER_ROW = 64

# A key is hot if it has roughly HOT_KEY_ROWS rows or more. Keys outside the top MAX_HOT_KEYS each
# account for at most 0.1% of the rows and are joined without salting.
HOT_KEY_ROWS = 8192
MAX_HOT_KEYS = 1000
_SAMPLES_PER_HOT_KEY = 32


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left-sided join with null-safe key equality. Key columns appear once in the result."""
    aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def join_lookup(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Left-join a materialized lookup table with unique keys. Broadcast it if small enough, otherwise salt the join."""
    row_bytes = octet_length(struct("*").cast("string")) + _BYTES_PER_ROW
    (lookup_bytes,) = lookup.select(F.sum(row_bytes)).first()
    if (lookup_bytes or 0) <= BROADCAST_BYTES:
        return rows.join(broadcast(lookup), key, "left")
    return join_salted(rows, lookup, key)


def join_salted(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Left-join a lookup table that has unique keys and may be too large to broadcast.

    Rows with a hot or null key are salted across all shuffle partitions, and the lookup rows for hot
    keys are replicated for each salt. Spark still broadcasts a lookup that is under its own threshold.
    """
    n_salts = 4 * get_shuffle_partitions(rows.sparkSession)
    is_hot = col(key).isin(_detect_hot_keys(rows, key))
    # Hashing the source partition id also spreads exact duplicates. Unlike a random salt, it is stable across retries.
    hashable_columns = [
        name for name, data_type in rows.dtypes if "map<" not in data_type
    ]
    salt = pmod(F.hash(*hashable_columns, spark_partition_id()), lit(n_salts))
    salted_rows = rows.withColumn(
        "_salt", when(is_hot | col(key).isNull(), salt).otherwise(0)
    )
    max_salt = when(is_hot, n_salts - 1).otherwise(0)
    replicated_lookup = lookup.withColumn("_salt", explode(sequence(lit(0), max_salt)))
    return salted_rows.join(replicated_lookup, [key, "_salt"], "left").drop("_salt")


def _detect_hot_keys(rows: DataFrame, key: str) -> list:
    """Detect hot keys from a sample. They only affect salting, never the join result."""
    sample_fraction = min(1.0, _SAMPLES_PER_HOT_KEY / HOT_KEY_ROWS)
    counts = (
        rows.select(key)
        .dropna()
        .sample(fraction=sample_fraction, seed=0)
        .groupBy(key)
        .count()
    )
    hot_keys = (
        counts.where(col("count") >= HOT_KEY_ROWS * sample_fraction)
        .orderBy(desc("count"))
        .limit(MAX_HOT_KEYS)
    )
    return [row[key] for row in hot_keys.collect()]
