"""Benchmark decontamination: an Aho-Corasick automaton matches the n-grams of all test items in a single scan."""

import math
from collections import defaultdict
from collections.abc import Sequence
from functools import partial
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_union,
    col,
    concat_ws,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    xxhash64,
)

from orderloom.llm.arrays import counts_to_offsets, build_record_lists
from orderloom.llm.documents import (
    WorkerSingleton,
    apply_text_udf,
    pack_columns,
    store,
    unpack_columns,
)
from orderloom.llm.words import ALPHANUMERIC_LOWER, Words

WINDOW_WORDS = 10

# Target bytes of benchmark text per automaton. A worker needs about 400 bytes of memory per byte of text.
AUTOMATON_BYTES = 2**19

_HITS_TYPE = "array<struct<first_word: long, n_words: long, start: long, end: long>>"
_SCAN_RESULT_SCHEMA = f"n_words long, hits {_HITS_TYPE}, item_ids array<string>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = WINDOW_WORDS,
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Annotate each document with the spans that overlap a benchmark.

    Each test item has an ``item_id``, and its ``fields`` (e.g. question and answer) are concatenated.
    Text is split into normalised words: A-Z are lower-cased, and non-alphanumeric ASCII characters
    are separators. Every n-gram of ``window`` words in an item is a search pattern. Shorter items
    are matched in full, and items with no words are skipped. The added columns are:

    * ``n_words`` and ``n_hit``: the total and matched word counts.
    * ``hits``: the maximal spans of matched words, each with ``start`` and ``end`` as zero-based
      code point offsets into the original text.
    * ``item_ids``: the distinct ids of the matched items, as sorted strings. Items with a null id
      still produce hits but are not listed.
    * ``contaminated``: whether any word matched.

    Null text has no words, and an empty benchmark matches nothing. Each row is checked independently on
    its full text, so null and duplicate ids have no effect. The documents are not shuffled. The
    benchmark's size is checked before broadcasting: if it exceeds ``automaton_bytes``, it is split into
    batches of about that size, with one scan per batch and the same result.
    """
    items = benchmark.select(
        col("item_id").cast("string"), concat_ws(" ", *fields).alias("text")
    ).distinct()
    (total_bytes,) = items.select(F.sum(octet_length("text"))).first()
    num_batches = math.ceil((total_bytes or 1) / automaton_bytes)
    df = pack_columns(docs).withColumns(
        {"hits": array().cast(_HITS_TYPE), "item_ids": array().cast("array<string>")}
    )
    for batch_id in range(num_batches):
        batch_items = items.where(
            pmod(xxhash64("item_id", "text"), lit(num_batches)) == batch_id
        ).toArrow()
        automaton = WorkerSingleton(
            docs.sparkSession, partial(_ItemAutomaton, batch_items, window)
        )
        scan_result = apply_text_udf(
            partial(_scan, automaton), _SCAN_RESULT_SCHEMA, col("hits")
        )
        df = (store(df) if batch_id else df).withColumns(
            {
                "n_words": scan_result["n_words"],
                "hits": scan_result["hits"],
                "item_ids": sort_array(
                    array_union("item_ids", scan_result["item_ids"])
                ),
            }
        )
    n_hit = aggregate(
        "hits.n_words", lit(0).cast("long"), lambda total, count: total + count
    )
    df = df.withColumns({"n_hit": n_hit, "contaminated": size("hits") > 0})
    return unpack_columns(
        df, "text", "n_words", "n_hit", "hits", "item_ids", "contaminated"
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop rows flagged by :func:`find_contamination` with the given options. Remaining rows are unchanged."""
    annotated = find_contamination(pack_columns(docs), benchmark, **options)
    return unpack_columns(annotated.where(~col("contaminated")), "text")


class _ItemAutomaton:
    """Aho-Corasick automaton over test item n-grams, each padded with spaces so that only whole words match."""

    def __init__(self, items: pa.Table, window: int) -> None:
        words = Words(items["text"].combine_chunks(), ALPHANUMERIC_LOWER)
        normalised, space_offsets = _normalise_words(words)
        starts, lengths, item_rows = words.shingles(window)
        item_ids = items["item_id"].to_pylist()
        ids_by_pattern = defaultdict(set)
        for start, end, row in zip(
            space_offsets[starts],
            space_offsets[starts + lengths],
            item_rows,
            strict=True,
        ):
            ids_by_pattern[normalised[start : end + 1]].add(item_ids[row])

        self.items = [tuple(ids - {None}) for ids in ids_by_pattern.values()]
        self._lengths = np.array(
            [pattern.count(" ") - 1 for pattern in ids_by_pattern], dtype=np.int64
        )
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for pattern_id, pattern in enumerate(ids_by_pattern):
            self._automaton.add_word(pattern, pattern_id)
        self._automaton.make_automaton()

    def occurrences(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the half-open word span of each match and its pattern's index into ``items``."""
        normalised, space_offsets = _normalise_words(words)
        matches = self._automaton.iter(normalised) if self.items else ()
        end_offsets, pattern_ids = (
            np.fromiter(chain.from_iterable(matches), dtype=np.int64).reshape(-1, 2).T
        )
        ends = np.searchsorted(space_offsets, end_offsets)
        starts = ends - self._lengths[pattern_ids]
        in_same_text = words.text_of(starts) == words.text_of(ends - 1)
        return starts[in_same_text], ends[in_same_text], pattern_ids[in_same_text]


def _normalise_words(words: Words) -> tuple[str, np.ndarray]:
    """Return the words joined and padded with single spaces (one character per byte), and the space offsets."""
    keep_mask = ~words.is_separator
    keep_mask[0] = keep_mask[words.ends] = True
    normalised = np.frombuffer(words.data, dtype=np.uint8)[keep_mask]
    space_offsets = counts_to_offsets(words.ends - words.starts + 1)
    normalised[space_offsets] = ord(" ")
    return normalised.tobytes().decode("latin-1"), space_offsets


def _scan(
    shared: WorkerSingleton[_ItemAutomaton], texts: pa.Array, earlier: pa.ListArray
) -> pa.StructArray:
    """Search the texts and merge the matches with the hits from earlier benchmark batches."""
    automaton = shared.get()
    words = Words(texts, ALPHANUMERIC_LOWER)
    starts, ends, pattern_ids = automaton.occurrences(words)
    item_ids = [set() for _ in range(len(texts))]
    for row, pattern_id in set(
        zip(words.text_of(starts).tolist(), pattern_ids.tolist(), strict=True)
    ):
        item_ids[row].update(automaton.items[pattern_id])

    prev_hits = earlier.flatten()
    prev_starts = (
        np.repeat(words.firsts[:-1], earlier.value_lengths())
        + prev_hits.field("first_word").to_numpy()
    )
    starts = np.concatenate([starts, prev_starts])
    ends = np.concatenate([ends, prev_starts + prev_hits.field("n_words").to_numpy()])
    order = np.argsort(starts)
    starts, ends = words.merged(starts[order], ends[order])

    rows = words.text_of(starts)
    char_starts, char_ends = words.characters(starts, ends)
    hits = build_record_lists(
        rows,
        len(texts),
        first_word=starts - words.firsts[rows],
        n_words=ends - starts,
        start=char_starts,
        end=char_ends,
    )
    columns = [words.counts, hits, pa.array(item_ids, pa.list_(pa.string()))]
    return pa.StructArray.from_arrays(columns, ["n_words", "hits", "item_ids"])
