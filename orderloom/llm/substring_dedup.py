"""Substring deduplication using fixed-size blocks as anchors.

Each text is split into blocks of half the window size, so every window contains a complete block.

1. Index the blocks of all texts and probe the index with every word n-gram of the same length. A block
   that matches any n-gram other than itself is an anchor. Every occurrence of a duplicate window contains one.
2. Extend each anchor left and right, one word at a time, to the windows that contain it (its extensions).
   Group identical extensions to find the earliest document that contains each.
3. Merge overlapping extensions that also occur in an earlier document into maximal duplicate spans.

Documents are partitioned into shards and hashes into the same number of buckets, both of bounded size.
Each shard deduplicates its hashes before the shuffle and packs them into one row per bucket. This avoids
skew: even a passage found in a third of all documents adds at most two hashes per shard to its bucket.
Documents are never compared pairwise.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from orderloom.llm.arrays import (
    find_sorted,
    counts_to_offsets,
    concat_ranges,
    build_record_lists,
    find_run_offsets,
)
from orderloom.llm.documents import (
    group_round_robin,
    assign_shards,
    pack_columns,
    store,
    unpack_columns,
)
from orderloom.llm.words import WHITESPACE_DELIMITED, Words, iter_text_chunks
from orderloom.session import get_shuffle_partitions

WINDOW_WORDS = 13
SHARD_BYTES = 2**23

# A hash is shuffled as its bucket plus a 32-bit key. Bucket size stays constant as the corpus grows, so the
# collision rate does too. Collisions only cost time: each extension also has an independent 64-bit check hash.
_KEY_DTYPE = np.dtype("<u4")
_EXTENSION_DTYPE = np.dtype([("key", _KEY_DTYPE), ("check", "<u8"), ("doc_id", "<i8")])
_ORIGIN_DTYPE = np.dtype([("check", "<u8"), ("doc_id", "<i8")])

_ROUTING_SCHEMA = "bucket int, shard int"
_RESULT_TYPES = {
    "text": "string",
    "n_words": "long",
    "n_removed": "long",
    "repeats": "array<struct<start: long, end: long, n_words: long, source_id: long>>",
}


def dedup_substrings(
    docs: DataFrame, window: int = WINDOW_WORDS, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalization. Duplicates are detected on the
    original input, not on the text left after removal. Sequences repeated only within one document are kept.

    * ``text``: the text with duplicate spans removed. Surrounding whitespace is preserved.
    * ``n_words`` and ``n_removed``: the number of input words and the number removed.
    * ``repeats``: the maximal spans of removed words. ``start`` and ``end`` are zero-based code point offsets
      into the original text, and ``source_id`` is the earliest document containing any of the span's windows.

    A null text stays null and has no words. Rows with a null ``doc_id`` are left unchanged and cause no
    removals from other rows. Rows with the same id are not deduplicated against each other.
    """
    # Use a multiple of the task count so that every task gets the same number of shards.
    sharded_docs, n_shards = assign_shards(
        pack_columns(docs),
        shard_bytes,
        multiple_of=get_shuffle_partitions(docs.sparkSession),
    )
    search = _AnchorSearch(window, buckets=n_shards)
    shards = group_round_robin(sharded_docs.drop("row").dropna(), "shard")

    hashes = shards.applyInArrow(
        lambda shard: search.hash_runs(shard),
        f"{_ROUTING_SCHEMA}, blocks binary, probes binary",
    )
    anchors = store(
        group_round_robin(hashes, "bucket").applyInArrow(
            _probe_index, f"{_ROUTING_SCHEMA}, anchors binary"
        )
    )

    with_anchors = shards.cogroup(group_round_robin(anchors, "shard"))
    extensions = with_anchors.applyInArrow(
        lambda shard, shard_anchors: search.extend(shard, shard_anchors),
        f"{_ROUTING_SCHEMA}, extensions binary",
    )
    origins = store(
        group_round_robin(extensions, "bucket").applyInArrow(
            _find_earliest_documents, "shard int, origins binary"
        )
    )

    schema = sharded_docs.select(
        "row",
        *(
            lit(None).cast(data_type).alias(name)
            for name, data_type in _RESULT_TYPES.items()
        ),
    ).schema
    with_origins = group_round_robin(sharded_docs, "shard").cogroup(
        group_round_robin(origins, "shard")
    )
    return unpack_columns(
        with_origins.applyInArrow(
            lambda shard, shard_origins: search.cut_repeats(shard, shard_origins),
            schema,
        ),
        *_RESULT_TYPES,
    )


@dataclass(frozen=True)
class _AnchorSearch:
    """Per-shard logic for the three deduplication steps."""

    window: int
    buckets: int

    @property
    def block(self) -> int:
        return (self.window + 1) // 2

    def hash_runs(self, shard: pa.Table) -> pa.Table:
        """Return the shard's distinct block hashes and its n-gram hashes (at most two copies each), by bucket."""
        blocks, probes = [], []
        for words, _ in _iter_words_and_ids(shard):
            rolling_hash = words.rolling()
            blocks.append(
                self._keys(
                    rolling_hash.at(
                        words.windows(self.block, step=self.block)[0], self.block
                    )
                )
            )
            probes.append(
                self._keys(rolling_hash.at(words.windows(self.block)[0], self.block))
            )
        blocks = _cap_duplicates(np.concatenate(blocks), 1)
        probes = _cap_duplicates(np.concatenate(probes), 2)
        buckets = _get_distinct_buckets(probes)
        return pa.table(
            {
                "bucket": buckets.astype(np.int32),
                "shard": pa.repeat(shard["shard"][0], len(buckets)),
                "blocks": _pack_records(
                    blocks.astype(_KEY_DTYPE), _find_bucket_offsets(blocks, buckets)
                ),
                "probes": _pack_records(
                    probes.astype(_KEY_DTYPE), _find_bucket_offsets(probes, buckets)
                ),
            }
        )

    def extend(self, shard: pa.Table, anchors: pa.Table) -> pa.Table:
        """Return the distinct windows around the anchors by bucket, each with its earliest document in the shard."""
        low_bits, counts = _unpack_records(anchors["anchors"], _KEY_DTYPE)
        anchor_keys = np.sort(
            np.repeat(anchors["bucket"].to_numpy().astype(np.int64), counts) << 32
            | low_bits
        )
        chunk_extensions = [
            self._extensions(words, doc_ids, anchor_keys)
            for words, doc_ids in _iter_words_and_ids(shard)
        ]
        keys, check_hashes, doc_ids = map(
            np.concatenate, zip(*chunk_extensions, strict=True)
        )
        order = np.lexsort((check_hashes, keys))
        group_starts = find_run_offsets(keys[order], check_hashes[order])[:-1]
        keys = keys[order[group_starts]]
        min_doc_ids = np.minimum.reduceat(doc_ids[order], group_starts)
        extensions = np.rec.fromarrays(
            [keys.astype(_KEY_DTYPE), check_hashes[order[group_starts]], min_doc_ids],
            dtype=_EXTENSION_DTYPE,
        )
        buckets = _get_distinct_buckets(keys)
        return pa.table(
            {
                "bucket": buckets.astype(np.int32),
                "shard": pa.repeat(shard["shard"][0], len(buckets)),
                "extensions": _pack_records(
                    extensions, _find_bucket_offsets(keys, buckets)
                ),
            }
        )

    def cut_repeats(self, shard: pa.Table, origins: pa.Table) -> pa.Table:
        """Remove the windows that occur in an earlier document from the shard's texts."""
        origin_records, _ = _unpack_records(origins["origins"], _ORIGIN_DTYPE)
        order = np.argsort(origin_records["check"])
        check_hashes = origin_records["check"][order]
        min_doc_ids = origin_records["doc_id"][order]
        results = [
            self._cut(words, doc_ids, check_hashes, min_doc_ids)
            for words, doc_ids in _iter_words_and_ids(shard)
        ]
        table = pa.concat_tables(results)
        text = pc.if_else(shard["text"].is_null(), shard["text"], table["text"])
        return table.set_column(0, "text", text).add_column(0, "row", shard["row"])

    def _keys(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % (self.buckets << 32)).view(np.int64)

    def _extensions(
        self, words: Words, doc_ids: np.ndarray, anchor_keys: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the key, check hash and document id of each window that contains an anchor."""
        rolling_hash = words.rolling()
        block_starts, text_indices = words.windows(self.block, step=self.block)
        is_anchor = (
            find_sorted(
                anchor_keys, self._keys(rolling_hash.at(block_starts, self.block))
            )
            >= 0
        )
        anchor_starts = block_starts[is_anchor]
        text_indices = text_indices[is_anchor]
        # A window starting further left contains the previous block and is generated from that block instead.
        min_starts = np.maximum(
            anchor_starts - self.block + 1, words.firsts[text_indices]
        )
        max_starts = np.minimum(
            anchor_starts, words.firsts[text_indices + 1] - self.window
        )
        counts = np.maximum(max_starts - min_starts + 1, 0)
        starts = concat_ranges(min_starts, counts)
        keys = self._keys(rolling_hash.at(starts, self.window))
        check_hashes = words.rolling(seed=1).at(starts, self.window)
        return keys, check_hashes, np.repeat(doc_ids[text_indices], counts)

    def _cut(
        self,
        words: Words,
        doc_ids: np.ndarray,
        check_hashes: np.ndarray,
        min_doc_ids: np.ndarray,
    ) -> pa.Table:
        starts, text_indices = words.windows(self.window)
        positions = find_sorted(
            check_hashes, words.rolling(seed=1).at(starts, self.window)
        )
        matches = np.flatnonzero(positions >= 0)
        duplicates = matches[
            min_doc_ids[positions[matches]] < doc_ids[text_indices[matches]]
        ]
        starts = starts[duplicates]
        window_source_ids = min_doc_ids[positions[duplicates]]
        span_starts, span_ends = words.merged(starts, starts + self.window)
        char_starts, char_ends = words.characters(span_starts, span_ends)
        source_ids = np.minimum.reduceat(
            window_source_ids, np.searchsorted(starts, span_starts)
        )
        repeats = build_record_lists(
            words.text_of(span_starts),
            len(doc_ids),
            start=char_starts,
            end=char_ends,
            n_words=span_ends - span_starts,
            source_id=source_ids,
        )
        columns = [
            _remove_word_spans(words, span_starts, span_ends),
            words.counts,
            words.per_text(span_starts, span_ends - span_starts),
            repeats,
        ]
        return pa.table(columns, names=list(_RESULT_TYPES))


def _probe_index(bucket: pa.Table) -> pa.Table:
    """Return each shard's anchors: blocks matched by at least two probes, since every block matches itself."""
    blocks, counts = _unpack_records(bucket["blocks"], _KEY_DTYPE)
    index = _cap_duplicates(blocks, 1)
    positions = find_sorted(
        index, np.sort(_unpack_records(bucket["probes"], _KEY_DTYPE)[0])
    )
    hit_counts = np.bincount(positions[positions >= 0], minlength=len(index))
    anchor_indices = np.flatnonzero(hit_counts[np.searchsorted(index, blocks)] > 1)
    offsets = np.searchsorted(anchor_indices, counts_to_offsets(counts))
    shard_anchors = bucket.select(["shard", "bucket"]).append_column(
        "anchors", _pack_records(blocks[anchor_indices], offsets)
    )
    return shard_anchors.filter(np.diff(offsets) > 0)


def _find_earliest_documents(bucket: pa.Table) -> pa.Table:
    """Return each shard's extensions, each with the earliest document in the corpus that contains it."""
    extensions, counts = _unpack_records(bucket["extensions"], _EXTENSION_DTYPE)
    order = np.lexsort((extensions["key"], extensions["check"]))
    group_offsets = find_run_offsets(
        extensions["key"][order], extensions["check"][order]
    )
    origins = np.empty(len(extensions), dtype=_ORIGIN_DTYPE)
    origins["check"] = extensions["check"]
    origins["doc_id"][order] = np.repeat(
        np.minimum.reduceat(extensions["doc_id"][order], group_offsets[:-1]),
        np.diff(group_offsets),
    )
    return bucket.select(["shard"]).append_column(
        "origins", _pack_records(origins, counts_to_offsets(counts))
    )


def _iter_words_and_ids(shard: pa.Table) -> Iterator[tuple[Words, np.ndarray]]:
    """Yield a shard's words and ids in chunks. Null ids become the minimum int64, so no document precedes them."""
    doc_ids = shard["doc_id"].fill_null(np.iinfo(np.int64).min).to_numpy()
    for row_slice, texts in iter_text_chunks(shard["text"]):
        yield Words(texts, WHITESPACE_DELIMITED), doc_ids[row_slice]


def _remove_word_spans(
    words: Words, span_starts: np.ndarray, span_ends: np.ndarray
) -> pa.Array:
    """Return the texts with the given half-open word spans removed."""
    byte_spans = np.stack(
        [words.starts[span_starts], words.ends[span_ends - 1]], axis=1
    )
    span_offsets = np.searchsorted(span_starts, words.firsts)
    texts = []
    for (start, next_start), (low, high) in zip(
        pairwise(words.text_starts), pairwise(span_offsets), strict=True
    ):
        boundaries = [start, *byte_spans[low:high].flat, next_start - 1]
        texts.append(
            b"".join(
                words.data[begin:end]
                for begin, end in zip(boundaries[::2], boundaries[1::2], strict=True)
            )
        )
    return pa.array(texts, pa.string())


def _cap_duplicates(values: np.ndarray, max_copies: int) -> np.ndarray:
    """Sort the values and keep at most ``max_copies`` of each."""
    values = np.sort(values)
    keep_mask = np.ones(len(values), dtype=bool)
    keep_mask[max_copies:] = values[max_copies:] != values[:-max_copies]
    return values[keep_mask]


def _get_distinct_buckets(sorted_keys: np.ndarray) -> np.ndarray:
    buckets = sorted_keys >> 32
    return buckets[find_run_offsets(buckets)[:-1]]


def _find_bucket_offsets(sorted_keys: np.ndarray, buckets: np.ndarray) -> np.ndarray:
    return np.append(np.searchsorted(sorted_keys, buckets << 32), len(sorted_keys))


def _pack_records(records: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize each slice of records delimited by ``offsets`` into one binary value."""
    buffers = [
        None,
        pa.py_buffer((offsets * records.itemsize).astype(np.int32)),
        pa.py_buffer(records.tobytes()),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _unpack_records(
    values: pa.ChunkedArray, record_dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize binary values into a flat record array and the record count of each value."""
    counts = pc.binary_length(values).to_numpy() // record_dtype.itemsize
    return np.frombuffer(b"".join(values.to_pylist()), dtype=record_dtype), counts
