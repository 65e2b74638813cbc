"""Tests that shard sizes are bounded and that temporary Spark settings are restored on exit."""

from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, repeat

from orderloom.llm.documents import (
    SMALL_ARROW_BATCH_CONF,
    default_settings,
    assign_shards,
)
from tests.llm.support import make_documents_df, generate_text
from tests.support import collect_rows

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def get_max_batch_size(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    texts = spark.range(200, numPartitions=1).select(
        repeat(lit("x"), 100_000).alias("text")
    )
    with default_settings(spark, SMALL_ARROW_BATCH_CONF):
        return (
            texts.mapInArrow(get_batch_sizes, "size long").agg(F.max("size")).first()[0]
        )


def test_long_texts_use_small_arrow_batches(spark):
    assert get_max_batch_size(spark) < 5 * 2**20
    assert spark.conf.get(BATCH_BYTES, None) is None


def test_session_batch_size_overrides_default(spark):
    spark.conf.set(BATCH_BYTES, "32m")
    try:
        assert get_max_batch_size(spark) > 16 * 2**20
    finally:
        spark.conf.unset(BATCH_BYTES)


def test_duplicate_rows_are_balanced_across_shards_regardless_of_partitioning(spark):
    rows = (
        [(seed, generate_text(20, seed)) for seed in range(600)]
        + [(7, generate_text(20, 7))] * 1000
        + [(None, None)] * 1400
    )
    sharded, n_shards = assign_shards(
        make_documents_df(spark, rows), shard_bytes=10_000, multiple_of=4
    )
    sharded_rows = collect_rows(sharded)
    shard_sizes = Counter(shard for _, _, shard in sharded_rows)
    assert Counter(row[:2] for row in sharded_rows) == Counter(rows)
    assert n_shards % 4 == 0 and set(shard_sizes) == set(range(n_shards))
    assert max(shard_sizes.values()) < 1.5 * len(rows) / n_shards
    resharded, _ = assign_shards(
        make_documents_df(spark, rows[::-1]).repartition(3),
        shard_bytes=10_000,
        multiple_of=4,
    )
    assert Counter(collect_rows(resharded)) == Counter(sharded_rows)
