"""Near-duplicate detection using MinHash LSH with tensored banding.

Standard banding needs separate MinHash values for each hash table. Here each document gets a small
set of half-keys, and every pair of them forms the key of one table (Andoni and Indyk, 2006): 33
half-keys of 4 values give 528 tables with keys of 8 values, using 132 MinHash values instead of 4,224.
Documents that share a bucket in any table are candidates, and :mod:`orderloom.llm.neighbourhoods` verifies
them against their full shingle sets.
"""

from dataclasses import dataclass
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    isnull,
    max_by,
    monotonically_increasing_id,
    posexplode,
    struct,
    xxhash64,
)

from orderloom.llm.arrays import minhash_bands, counts_to_offsets, find_run_offsets
from orderloom.llm.documents import (
    apply_text_udf,
    pack_columns,
    filter_duplicate_keys,
    store,
    unpack_columns,
)
from orderloom.llm.neighbourhoods import verify_candidate_links
from orderloom.llm.words import WHITESPACE_DELIMITED_LOWER, Words
from orderloom.operators.graph import connected_components
from orderloom.operators.joins import join_salted
from orderloom.operators.ordered import first_per_group

_DOCUMENT_KEYS = ["doc_id", "text_hash"]


@dataclass(frozen=True)
class NearDedupSettings:
    """Settings for linking documents whose shingle sets have a Jaccard similarity of at least ``percent``.

    ``miss_probability`` bounds the false negative rate at the threshold; more similar pairs are missed far less
    often. A higher ``half_key_rows`` gives fewer false positive candidates but needs more MinHash values.
    """

    shingle_words: int = 5
    percent: int = 80
    half_key_rows: int = 4
    miss_probability: float = 1e-6

    def __post_init__(self) -> None:
        if not (0 < self.percent <= 100 and self.miss_probability > 0):
            raise ValueError(
                "the similarity must be 1 to 100 percent, and the miss probability above 0"
            )

    @property
    def half_keys(self) -> int:
        """The minimum number of half-keys that satisfies ``miss_probability``, given that a pair must match on two."""
        p_match = (self.percent / 100) ** self.half_key_rows
        return next(
            n_keys
            for n_keys in count(2)
            if (1 - p_match) ** n_keys
            + n_keys * p_match * (1 - p_match) ** (n_keys - 1)
            <= self.miss_probability
        )


def cluster_near_duplicates(
    docs: DataFrame, settings: NearDedupSettings = NearDedupSettings()
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    Words are split on ASCII whitespace, with A-Z lowercased. A text's shingles are its distinct n-grams
    of ``shingle_words`` words; a shorter text forms a single shingle. ``component_id`` is the smallest
    id in the document's connected component, and ``kept`` is true for the document with that id.

    A null or blank text has no shingles and is never linked. A row with a null ``doc_id`` is never
    linked either; it is kept and has a null component. Rows with the same id count as one document,
    which can be linked through any of their texts. Other columns are ignored.
    """
    return _assign_clusters(_pack_with_text_hash(docs), settings).drop("text_hash")


def drop_near_duplicates(
    docs: DataFrame, settings: NearDedupSettings = NearDedupSettings()
) -> DataFrame:
    """Return the rows that :func:`cluster_near_duplicates` keeps, unchanged and deduplicated by id and text."""
    rows = _pack_with_text_hash(docs)
    duplicate_keys = store(
        _assign_clusters(rows, settings).where(~col("kept")).select(*_DOCUMENT_KEYS)
    )
    distinct_rows = first_per_group(rows, _DOCUMENT_KEYS, [col("row").cast("string")])
    return unpack_columns(
        distinct_rows.join(duplicate_keys.distinct(), _DOCUMENT_KEYS, "left_anti"),
        "text",
    )


def _pack_with_text_hash(docs: DataFrame) -> DataFrame:
    return pack_columns(docs).withColumn("text_hash", xxhash64("text"))


def _assign_clusters(rows: DataFrame, settings: NearDedupSettings) -> DataFrame:
    sketch = apply_text_udf(
        partial(_sketch, settings), "n_shingles long, digest binary, halves array<long>"
    )
    sketches = store(
        rows.select(*_DOCUMENT_KEYS, sketch.alias("sketch")).select(
            *_DOCUMENT_KEYS, "sketch.*"
        )
    )

    # Link documents with identical shingle sets directly and collapse them into a single node.
    linkable = sketches.where(col("doc_id").isNotNull() & (col("n_shingles") > 0))
    representatives = linkable.groupBy("digest").agg(
        F.min(struct(*_DOCUMENT_KEYS, "halves")).alias("earliest")
    )
    nodes = store(
        representatives.select(
            "digest", "earliest.*", monotonically_increasing_id().alias("node")
        )
    )
    digest_matches = join_salted(
        linkable.select("digest", col("doc_id").alias("source")),
        nodes.select("digest", col("doc_id").alias("target")),
        "digest",
    )

    candidate_keys = store(
        nodes.select("node", *_DOCUMENT_KEYS).join(
            _assign_centres(_build_lsh_keys(nodes)), "node"
        )
    )
    texts = rows.join(
        candidate_keys.hint("shuffle_hash"), _DOCUMENT_KEYS
    ).dropDuplicates(["node"])
    shingles = apply_text_udf(
        partial(_build_shingle_lists, settings.shingle_words), "array<long>"
    )
    candidates = store(
        texts.select("node", "doc_id", "centres", shingles.alias("shingles"))
    )

    exact_match_edges = store(
        digest_matches.where(col("source") != col("target")).drop("digest")
    )
    edges = verify_candidate_links(candidates, settings.percent).unionByName(
        exact_match_edges
    )
    roots = connected_components(edges).withColumnRenamed("node", "doc_id")
    return join_salted(
        sketches.select(*_DOCUMENT_KEYS, "n_shingles"), roots, "doc_id"
    ).select(
        *_DOCUMENT_KEYS,
        "n_shingles",
        coalesce("root", "doc_id").alias("component_id"),
        isnull("root").alias("kept")
    )


def _build_lsh_keys(nodes: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``rank`` and its ``bucket`` in every table where a collision is possible.

    A pair of half-keys can only collide if both do, so unique half-keys are pruned before pairing, and
    a document that resembles no other gets no LSH keys. The rank increases with the number of nodes that
    share the half-keys, so the most representative node in a group of near duplicates ranks highest.
    """
    shared_halves = filter_duplicate_keys(
        nodes.select("node", explode("halves").alias("half")), "half"
    )
    tie_break = xxhash64("node") / 2.0**64
    ranked_nodes = store(
        shared_halves.groupBy("node").agg(
            collect_list("half").alias("halves"),
            (F.sum("uses") + tie_break).alias("rank"),
        )
    )
    return (
        ranked_nodes.select("*", posexplode("halves").alias("place", "second"))
        .withColumn("first", explode(F.slice("halves", 1, col("place"))))
        .select("node", "rank", col("first").bitwiseXOR(col("second")).alias("bucket"))
    )


def _assign_centres(lsh_keys: DataFrame) -> DataFrame:
    """Return each candidate ``node`` with its neighbourhood ``centres``. All nodes in a bucket share a centre.

    A bucket's leader is its highest-ranked node, and its centre is the highest-ranked leader across that node's
    buckets. This collapses the hundreds of buckets of a group of near duplicates into about one neighbourhood.
    """
    aggs = max_by("node", "rank").alias("leader"), F.max("rank").alias("leader_rank")
    leaders = store(
        filter_duplicate_keys(lsh_keys, "bucket", *aggs)
        .select("node", "leader", "leader_rank")
        .distinct()
    )
    centres = leaders.groupBy("node").agg(
        max_by("leader", "leader_rank").alias("centre")
    )
    with_centres = join_salted(
        leaders.drop("leader_rank"),
        centres.withColumnRenamed("node", "leader"),
        "leader",
    )
    return with_centres.groupBy("node").agg(collect_set("centre").alias("centres"))


def _compute_shingle_sets(
    shingle_words: int, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with per-text offsets."""
    words = Words(texts, WHITESPACE_DELIMITED_LOWER)
    starts, lengths, text_indices = words.shingles(shingle_words)
    hashes = words.rolling().at(starts, lengths)
    offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
    for start, end in pairwise(offsets):
        hashes[start:end].sort()
    distinct_indices = find_run_offsets(text_indices, hashes)[:-1]
    return hashes[distinct_indices], np.searchsorted(distinct_indices, offsets)


def _build_shingle_lists(shingle_words: int, texts: pa.Array) -> pa.ListArray:
    hashes, offsets = _compute_shingle_sets(shingle_words, texts)
    return pa.ListArray.from_arrays(offsets.astype(np.int32), hashes.view(np.int64))


def _sketch(settings: NearDedupSettings, texts: pa.Array) -> pa.StructArray:
    hashes, offsets = _compute_shingle_sets(settings.shingle_words, texts)
    sizes = np.diff(offsets)
    digests = pa.array(
        [xxhash.xxh3_128_digest(hashes[start:end]) for start, end in pairwise(offsets)]
    )
    keys = minhash_bands(
        hashes, offsets[:-1][sizes > 0], settings.half_keys, settings.half_key_rows
    )
    key_offsets = counts_to_offsets(np.where(sizes > 0, settings.half_keys, 0)).astype(
        np.int32
    )
    half_keys = pa.ListArray.from_arrays(key_offsets, keys.ravel().view(np.int64))
    return pa.StructArray.from_arrays(
        [sizes, digests, half_keys], ["n_shingles", "digest", "halves"]
    )
