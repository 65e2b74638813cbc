"""Exact verification of near-duplicate candidates without enumerating candidate pairs.

Candidates are grouped into neighbourhoods around a centre. Each member is first compared with the centre,
which takes linear time and connects a group of close duplicates of any size. Only an outlier (``is_stray``),
a member not similar enough to the centre, can then change connectivity, so it is compared with all members.

For that comparison, each shingle set is encoded as its symmetric difference from the centre's set. This is
exact, because it preserves the symmetric difference between any two sets, and the encoded sets are small. A large
neighbourhood is partitioned into blocks, and each outlier block is paired with every other block in a separate task.
Only this last step scales with the product of a neighbourhood's outlier and member counts.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    ceil,
    col,
    concat,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from orderloom.llm.arrays import counts_to_offsets, concat_ranges
from orderloom.llm.documents import store
from orderloom.operators.joins import join_salted
from orderloom.session import get_shuffle_partitions

# Approximate per-block limits on the number of members and the total shingles in their differences.
BLOCK_MEMBERS = 4096
BLOCK_SHINGLES = 2**20

# Blocks can shrink to this fraction of their full size when a neighbourhood would otherwise leave tasks idle.
_MIN_BLOCK_FRACTION = 1 / 32


def verify_candidate_links(candidates: DataFrame, percent: int) -> DataFrame:
    """Return (``source``, ``target``) edges with the same connected components as all similar member pairs.

    ``candidates`` is a materialized table with one row per ``node``: its ``doc_id``, its distinct ``shingles``, and
    the nodes that are its neighbourhood ``centres``. ``percent`` is the inclusive Jaccard similarity threshold.
    """
    members = store(_compare_with_centres(candidates, percent))
    centre_edges = (
        members.where(~col("is_stray"))
        .select("doc_id", "centre_id")
        .toDF("source", "target")
    )
    tiles = _assign_tiles(members).groupBy("centre", "stray_block", "other_block")
    return centre_edges.union(
        tiles.applyInArrow(
            lambda tile: _link_outliers(tile, percent), "source long, target long"
        )
    )


def _is_similar(
    size_sum: Column | np.ndarray, distance: Column | np.ndarray, percent: int
) -> Column | np.ndarray:
    """Check the Jaccard threshold for two sets, given their summed sizes and the size of their symmetric difference."""
    return 100 * (size_sum - distance) >= percent * (size_sum + distance)


def _compare_with_centres(candidates: DataFrame, percent: int) -> DataFrame:
    """Return one row per neighbourhood and non-centre member, with its symmetric ``difference`` from the centre."""
    members = candidates.select(
        "node", "doc_id", "shingles", explode("centres").alias("centre")
    )
    centres = candidates.select("node", "doc_id", "shingles").toDF(
        "centre", "centre_id", "centre_shingles"
    )
    difference = concat(
        array_except("shingles", "centre_shingles"),
        array_except("centre_shingles", "shingles"),
    )
    size, centre_size = (
        F.size(name).cast("long") for name in ("shingles", "centre_shingles")
    )
    return (
        join_salted(members.where(col("node") != col("centre")), centres, "centre")
        .withColumn("difference", difference)
        .withColumn(
            "is_stray", ~_is_similar(size + centre_size, F.size("difference"), percent)
        )
        .select(
            "centre",
            "centre_id",
            "doc_id",
            size.alias("size"),
            "difference",
            "is_stray",
        )
    )


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Replicate each member to every tile (block pair) that includes its block. Outlier blocks are numbered first."""
    is_outlier = col("is_stray")
    load = 1 / BLOCK_MEMBERS + F.size("difference") / BLOCK_SHINGLES
    target_blocks = math.isqrt(get_shuffle_partitions(members.sparkSession))

    def count_blocks(condition: Column) -> Column:
        total_load = F.sum(when(condition, load).otherwise(0))
        return ceil(
            greatest(
                total_load, least(total_load / _MIN_BLOCK_FRACTION, lit(target_blocks))
            )
        )

    block_counts = members.groupBy("centre").agg(
        count_blocks(is_outlier).alias("stray_blocks"),
        count_blocks(~is_outlier).alias("close_blocks"),
    )
    n_outlier = col("stray_blocks")
    n_inlier = col("close_blocks")
    row_hash = xxhash64("doc_id", "difference")
    return (
        join_salted(members, store(block_counts.where(n_outlier > 0)), "centre")
        .where(n_outlier.isNotNull())
        .withColumn(
            "block",
            when(is_outlier, pmod(row_hash, n_outlier)).otherwise(
                n_outlier + pmod(row_hash, n_inlier)
            ),
        )
        .withColumn(
            "met",
            explode(
                sequence(
                    lit(0),
                    when(is_outlier, n_outlier + n_inlier).otherwise(n_outlier) - 1,
                )
            ),
        )
        .withColumns(
            {
                "stray_block": least("block", "met"),
                "other_block": greatest("block", "met"),
            }
        )
        .select(
            "centre",
            "stray_block",
            "other_block",
            "block",
            "doc_id",
            "size",
            "difference",
        )
    )


def _link_outliers(tile: pa.Table, percent: int) -> pa.Table:
    """Probe an inverted index of the tile with each outlier in the lower-numbered block. Return a spanning forest."""
    differences = tile["difference"].combine_chunks()
    lengths = differences.value_lengths().to_numpy()
    sizes = tile["size"].to_numpy()
    _, shingle_ids, counts = np.unique(
        differences.flatten().to_numpy(), return_inverse=True, return_counts=True
    )
    postings = np.repeat(np.arange(len(tile)), lengths)[np.argsort(shingle_ids)]
    posting_offsets = counts_to_offsets(counts)
    shingle_offsets = counts_to_offsets(lengths)

    doc_ids = tile["doc_id"].to_numpy()
    roots = doc_ids.copy()
    for outlier in np.flatnonzero(
        tile["block"].to_numpy() == tile["stray_block"].to_numpy()
    ):
        probes = shingle_ids[shingle_offsets[outlier] : shingle_offsets[outlier + 1]]
        overlap = np.bincount(
            postings[concat_ranges(posting_offsets[probes], counts[probes])],
            minlength=len(tile),
        )
        matched_roots = roots[
            _is_similar(
                sizes + sizes[outlier],
                lengths + lengths[outlier] - 2 * overlap,
                percent,
            )
        ]
        if matched_roots.min() < matched_roots.max():
            roots[np.isin(roots, matched_roots)] = matched_roots.min()
    return pa.table({"source": doc_ids, "target": roots}).filter(roots != doc_ids)
