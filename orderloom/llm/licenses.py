"""License scanning: find candidate notices with MinHash LSH over sliding windows, then verify by exact containment."""

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, sort_array

from orderloom.llm.arrays import (
    find_sorted,
    minhash_bands,
    counts_to_offsets,
    concat_ranges,
    build_record_lists,
)
from orderloom.llm.documents import WorkerSingleton, apply_text_udf
from orderloom.llm.license_notices import NOTICES
from orderloom.llm.words import ALPHANUMERIC_LOWER, Words

_MATCHES_TYPE = (
    "array<struct<license: string, containment: double, start: long, end: long>>"
)
_SHINGLE_FILTER_BITS = 20
_WINDOW_BATCH_SIZE = 1024


@dataclass(frozen=True)
class ScanSettings:
    """Match threshold and LSH recall settings.

    A passage matches if it contains at least the ``containment`` fraction of a notice's distinct shingles. For
    passages up to ``stretch`` times the notice's length, the false negative rate is at most ``miss_probability``.
    """

    shingle_words: int = 3
    containment: float = 0.8
    stretch: float = 1.25
    band_rows: int = 2
    miss_probability: float = 1e-6

    def bands_for(self, similarity: float) -> int:
        """Return the number of LSH bands needed to meet ``miss_probability`` at the given Jaccard similarity."""
        return math.ceil(
            math.log(self.miss_probability) / math.log1p(-(similarity**self.band_rows))
        )


def scan_licenses(
    docs: DataFrame,
    notices: Mapping[str, Sequence[str]] = NOTICES,
    settings: ScanSettings = ScanSettings(),
) -> DataFrame:
    """Add the license notices found anywhere in each document, without a shuffle.

    ``notices`` maps each license to its notice texts. Matching ignores ASCII case, ASCII punctuation
    and line breaks. If several notices match the same passage, the best match is kept, with ties
    broken by license name in ascending order.

    * ``license_matches``: the matches in text order, each with its ``license``, its exact
      ``containment``, and its ``start`` and ``end`` as 0-based code point offsets.
    * ``licenses``: the distinct matched licenses, sorted.

    Both are empty for a null or empty text. Results depend only on each row's full text, so null and
    duplicate ids have no effect. A notice with fewer words than a shingle raises ``ValueError``.
    """
    templates = [
        _build_template(license_id, notice, settings)
        for license_id, texts in notices.items()
        for notice in texts
    ]
    indexes = WorkerSingleton(
        docs.sparkSession, partial(_index_by_stride, templates, settings)
    )
    matches = apply_text_udf(
        partial(_scan, indexes, settings.shingle_words), _MATCHES_TYPE
    )
    licenses = sort_array(array_distinct(matches["license"]))
    return docs.withColumns({"licenses": licenses, "license_matches": matches})


@dataclass(frozen=True)
class _Template:
    """A notice's sorted distinct shingles. A match contains at least ``needed`` of them within ``stride``."""

    license: str
    shingles: np.ndarray
    needed: int
    stride: int

    @property
    def lowest_similarity(self) -> float:
        """Lower bound on the Jaccard similarity with a two-stride window that contains a match."""
        return self.needed / (2 * self.stride + len(self.shingles) - self.needed)


@dataclass(frozen=True)
class _Match:
    """A verified match, with the sorted positions of its matching shingles in the text."""

    license: str
    containment: float
    places: np.ndarray

    @property
    def rank(self) -> tuple:
        """Sort key that puts the best match first: highest containment, then most shingles, then shortest span."""
        return (
            -self.containment,
            -len(self.places),
            np.ptp(self.places),
            self.license,
            self.places[0],
        )


class _BandIndex:
    """An LSH index of band keys for templates with the same window size.

    Windows are two strides long and start at every stride, so any passage of up to one stride fits entirely
    in some window. This gives a lower bound on that window's similarity, which determines the number of bands.
    """

    def __init__(self, templates: Sequence[_Template], settings: ScanSettings) -> None:
        self._templates = templates
        self._stride = templates[0].stride
        self._fewest_needed = min(template.needed for template in templates)
        n_bands = settings.bands_for(
            min(template.lowest_similarity for template in templates)
        )
        self._sketch = partial(minhash_bands, bands=n_bands, rows=settings.band_rows)
        shingles = np.concatenate([template.shingles for template in templates])
        keys = self._sketch(
            shingles,
            counts_to_offsets([len(template.shingles) for template in templates])[:-1],
        ).ravel()
        order = np.argsort(keys)
        self._keys = keys[order]
        self._owners = order // n_bands
        self._may_be_known = np.zeros(2**_SHINGLE_FILTER_BITS, dtype=bool)
        self._may_be_known[_hash_to_slots(shingles)] = True

    def matches(
        self, shingles: np.ndarray, text_offsets: np.ndarray
    ) -> Iterator[_Match]:
        """Yield the verified matches in the shingles of a batch of texts."""
        starts, ends = self._windows(shingles, text_offsets)
        for offset in range(0, len(starts), _WINDOW_BATCH_SIZE):
            batch = slice(offset, offset + _WINDOW_BATCH_SIZE)
            for window_idx, template_idx in self._retrieve(
                shingles, starts[batch], ends[batch] - starts[batch]
            ):
                start = starts[offset + window_idx]
                end = ends[offset + window_idx]
                template = self._templates[template_idx]
                shingle_indices = find_sorted(
                    template.shingles, shingles[start:end]
                ).tolist()
                n_shared = len(set(shingle_indices) - {-1})
                if n_shared >= template.needed:
                    yield _Match(
                        template.license,
                        n_shared / len(template.shingles),
                        start + _find_tightest_positions(shingle_indices, n_shared),
                    )

    def _windows(
        self, shingles: np.ndarray, text_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the bounds of the windows to sketch, pruning those with too few template shingles to match."""
        counts = -(-np.diff(text_offsets) // self._stride)
        starts = concat_ranges(text_offsets[:-1], counts, self._stride)
        ends = np.minimum(
            starts + 2 * self._stride, np.repeat(text_offsets[1:], counts)
        )
        cumulative_hits = counts_to_offsets(
            self._may_be_known[_hash_to_slots(shingles)]
        )
        is_candidate = (
            cumulative_hits[ends] - cumulative_hits[starts] >= self._fewest_needed
        )
        return starts[is_candidate], ends[is_candidate]

    def _retrieve(
        self, shingles: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Return the distinct (window, template) index pairs that collide in at least one band."""
        keys = self._sketch(
            shingles[concat_ranges(starts, lengths)], counts_to_offsets(lengths)[:-1]
        )
        low, high = (
            np.searchsorted(self._keys, keys.ravel(), side)
            for side in ("left", "right")
        )
        windows = np.repeat(np.arange(keys.size) // keys.shape[1], high - low)
        pairs = np.unique(
            windows * len(self._templates)
            + self._owners[concat_ranges(low, high - low)]
        )
        return zip(*np.divmod(pairs, len(self._templates)), strict=True)


def _build_template(name: str, notice: str, settings: ScanSettings) -> _Template:
    words = Words(pa.array([notice]), ALPHANUMERIC_LOWER)
    starts, _ = words.windows(settings.shingle_words)
    if not len(starts):
        raise ValueError(
            f"a notice of {name} has fewer than {settings.shingle_words} words"
        )
    shingles = np.unique(words.rolling().at(starts, settings.shingle_words))
    min_shingles = math.ceil(round(settings.containment * len(shingles), 9))
    return _Template(
        name,
        shingles,
        min_shingles,
        stride=2 ** math.ceil(math.log2(settings.stretch * len(starts))),
    )


def _index_by_stride(
    templates: Sequence[_Template], settings: ScanSettings
) -> list[_BandIndex]:
    by_stride = defaultdict(list)
    for template in templates:
        by_stride[template.stride].append(template)
    return [_BandIndex(group, settings) for group in by_stride.values()]


def _hash_to_slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> (64 - _SHINGLE_FILTER_BITS)).view(np.int64)


def _find_tightest_positions(values: list[int], n_distinct: int) -> np.ndarray:
    """Return one position per distinct value, ignoring -1, from the shortest span that covers them all."""
    last_seen: dict[int, int] = {}
    best: list[int] = []
    for position, value in enumerate(values):
        if value >= 0:
            last_seen.pop(value, None)
            last_seen[value] = position
            if len(last_seen) == n_distinct and (
                not best or position - min(last_seen.values()) < best[-1] - best[0]
            ):
                best = list(last_seen.values())
    return np.array(best)


def _suppress_overlapping_matches(
    matches: Sequence[_Match], n_shingles: int
) -> list[_Match]:
    """Drop matches with more than half their shingles covered by better ones, and return the rest in text order."""
    is_covered = np.zeros(n_shingles, dtype=bool)
    selected = []
    for match in sorted(matches, key=lambda match: match.rank):
        if is_covered[match.places].mean() <= 0.5:
            is_covered[match.places] = True
            selected.append(match)
    return sorted(selected, key=lambda match: match.places[0])


def _scan(
    indexes: WorkerSingleton[list[_BandIndex]], shingle_words: int, texts: pa.Array
) -> pa.ListArray:
    words = Words(texts, ALPHANUMERIC_LOWER)
    shingle_starts, row_indices = words.windows(shingle_words)
    shingles = words.rolling().at(shingle_starts, shingle_words)
    text_offsets = np.searchsorted(row_indices, np.arange(len(texts) + 1))
    all_matches = [
        match
        for index in indexes.get()
        for match in index.matches(shingles, text_offsets)
    ]
    matches = _suppress_overlapping_matches(all_matches, len(shingles))
    first_positions, last_positions = (
        np.array([match.places[[0, -1]] for match in matches], dtype=np.int64)
        .reshape(-1, 2)
        .T
    )
    start, end = words.characters(
        shingle_starts[first_positions], shingle_starts[last_positions] + shingle_words
    )
    return build_record_lists(
        row_indices[first_positions],
        len(texts),
        license=pa.array([match.license for match in matches], pa.string()),
        containment=pa.array([match.containment for match in matches], pa.float64()),
        start=start,
        end=end,
    )
