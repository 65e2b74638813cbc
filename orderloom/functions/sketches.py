"""Approximate distinct counts with bounded memory."""

from pyspark.sql import Column
from pyspark.sql.functions import col, hll_sketch_agg, when, xxhash64

# With 2**14 registers, a sketch uses at most 16 kB and has a standard error of 0.8 percent.
PRECISION_BITS = 14


def hash_id(col_name: str) -> Column:
    """Return a 64-bit hash of a non-null ID. Without hashing, sketches would skip empty-string IDs."""
    return when(col(col_name).isNotNull(), xxhash64(col_name))


def distinct_sketch(col_name: str) -> Column:
    """Aggregate the column's non-null values into a mergeable HyperLogLog sketch."""
    return hll_sketch_agg(hash_id(col_name), PRECISION_BITS)
