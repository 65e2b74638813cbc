"""Spark helpers shared by the operators: packing pass-through columns, sharding rows and applying text UDFs."""

import math
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from typing import Generic, TypeVar

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from orderloom.llm.words import iter_text_chunks
from orderloom.operators.joins import join_lookup, join_salted
from orderloom.operators.ordered import ordered_groups, row_number
from orderloom.session import get_shuffle_partitions
from orderloom.sources.scratch import materialize

_Value = TypeVar("_Value")

SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Each batch sent to Python is held in memory several times, off-heap and in the worker.
SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}

# Per-row overhead added to the text size, so that rows without text also count toward shard size.
_BYTES_PER_ROW = 16


def pack_columns(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, packing all other columns into the ``row`` struct."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        col("text").cast("string").alias("text"),
        struct("*").withField("text", lit("")).alias("row"),
    )


def unpack_columns(rows: DataFrame, *result_cols: str) -> DataFrame:
    """Expand the ``row`` struct and add the result columns, replacing any columns of the same name."""
    row = col("row")
    for name in result_cols:
        row = row.withField(name, col(name))
    return rows.select(row.alias("row")).select("row.*")


def apply_text_udf(
    func: Callable[..., pa.Array], result_type: str, *extra_cols: Column
) -> Column:
    """Apply ``func`` as an Arrow UDF to the ``text`` column and any extra columns, one chunk at a time."""

    def apply_in_chunks(texts: pa.Array, *extra_arrays: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(chunk, *(array[rows] for array in extra_arrays))
                for rows, chunk in iter_text_chunks(texts)
            ]
        )

    return arrow_udf(apply_in_chunks, result_type)(
        col("text").cast("string"), *extra_cols
    )


def with_text_metrics(
    docs: DataFrame, metrics_func: Callable[[pa.Array], pa.StructArray], schema: str
) -> DataFrame:
    """Add the columns that ``metrics_func`` computes for each text independently. Only ``text`` leaves the JVM."""
    metrics = apply_text_udf(metrics_func, schema)
    return docs.withColumns(
        {name: metrics[name] for name in StructType.fromDDL(schema).names}
    )


def assign_shards(
    docs: DataFrame, shard_bytes: int, multiple_of: int = 1
) -> tuple[DataFrame, int]:
    """Return the rows with a ``shard`` column and the shard count, targeting about ``shard_bytes`` per shard.

    The assignment is stable across reads. Sharding on a hash of ``doc_id`` and ``text`` spreads out both
    duplicate texts and duplicate ids. Hot keys, where rows with the same id and text would fill a shard
    by themselves, have their rows numbered and distributed round-robin across all shards.
    """
    rows = docs.withColumn("identity", xxhash64("doc_id", "text"))
    row_bytes = coalesce(octet_length("text"), lit(0)).cast("long") + _BYTES_PER_ROW
    key_stats = store(
        rows.groupBy("identity").agg(
            count("*").alias("repeats"), F.sum(row_bytes).alias("size")
        )
    )
    is_hot_key = (col("repeats") > 1) & (col("size") > shard_bytes)
    total_bytes, n_hot_keys = key_stats.select(
        F.sum("size"), count_if(is_hot_key)
    ).first()
    n_shards = multiple_of * math.ceil((total_bytes or 1) / (multiple_of * shard_bytes))

    numbered = (
        _number_hot_key_rows(rows, key_stats.where(is_hot_key))
        if n_hot_keys
        else rows.withColumn("repeat", lit(0))
    )
    shard = (pmod("identity", lit(n_shards)) + col("repeat")) % n_shards
    return numbered.select(*docs.columns, shard.cast("int").alias("shard")), n_shards


def _number_hot_key_rows(rows: DataFrame, hot_keys: DataFrame) -> DataFrame:
    """Add ``repeat``: the 1-based row number within each hot ``identity`` key, or 0 for other keys."""
    flagged = join_lookup(
        rows, store(hot_keys.select("identity", "repeats")), "identity"
    )
    hot_rows = flagged.where(col("repeats").isNotNull()).withColumn(
        "serial", monotonically_increasing_id()
    )
    numbered = (
        ordered_groups(store(hot_rows), ["identity"], ["serial"])
        .measure(repeat=row_number())
        .rows
    )
    other_rows = flagged.where(col("repeats").isNull()).withColumn("repeat", lit(0))
    return other_rows.unionByName(store(numbered.drop("serial"))).drop("repeats")


def group_round_robin(rows: DataFrame, id_col: str) -> GroupedData:
    """Group rows by a 32-bit id, assigning ids to partitions round-robin to avoid the skew of hash partitioning."""
    return rows.repartitionById(
        get_shuffle_partitions(rows.sparkSession), id_col
    ).groupBy(id_col)


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply Spark settings, skipping any that are already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def store(rows: DataFrame) -> DataFrame:
    """Materialize rows in the shared scratch directory and have Spark clean up the shuffle files immediately."""
    with default_settings(rows.sparkSession, SHUFFLE_CLEANUP_CONF):
        return materialize(rows)


def filter_duplicate_keys(rows: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Return the rows with a duplicated key, adding the key's row count as ``uses`` and any extra aggregates.

    Unlike a window function, this partially aggregates hot keys before the shuffle and salts the join back.
    """
    duplicate_keys = (
        rows.groupBy(key)
        .agg(count("*").alias("uses"), *aggregates)
        .where(col("uses") > 1)
    )
    return join_salted(rows, duplicate_keys, key).where(col("uses").isNotNull())


class WorkerSingleton(Generic[_Value]):
    """A value that is built lazily once per Python worker and cached across tasks.

    The ``build`` function is broadcast, so anything it captures must be of bounded size.
    """

    def __init__(self, spark: SparkSession, build: Callable[[], _Value]) -> None:
        self._shared = spark.sparkContext.broadcast({"build": cloudpickle.dumps(build)})

    def get(self) -> _Value:
        """Return the current worker's value, building it on first use."""
        cache = self._shared.value
        if "value" not in cache:
            cache["value"] = cloudpickle.loads(cache["build"])()
        return cache["value"]
