"""Skew-tolerant window functions.

A standard window sorts each group in a single task, which becomes a bottleneck for hot keys (a guest
account, a blank order id) or a global ranking. This module splits large groups into contiguous slices
of their sort order. The window runs within each slice, and one summary row per slice propagates running
totals and lag/lead values across slice boundaries. Sampling is only used to choose the boundaries: every
row is processed, and the result does not depend on where they fall. If there are no large groups,
nothing is sliced and the plan is a standard window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    flatten,
    get,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    when,
)

from orderloom.functions.numbers import as_column
from orderloom.operators.joins import join_null_safe
from orderloom.session import get_shuffle_partitions
from orderloom.sources.scratch import cached, materialize

# A slice holds about an eighth of the rows of an average shuffle partition, subject to these limits.
SLICES_PER_PARTITION = 8
MIN_SLICE_ROWS = 4096
MAX_SLICES = 32768
SAMPLES_PER_SLICE = 16

_FIRST = Window.unboundedPreceding
_LAST = Window.unboundedFollowing


@dataclass(frozen=True)
class WindowMeasure:
    """A window function decomposed so that it can be computed per slice and then combined."""

    within: Callable[[WindowSpec], Column]
    summary: Column
    across: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column | str) -> WindowMeasure:
    """Return the cumulative sum of a non-null value, including the current row."""
    return WindowMeasure(
        within=lambda rows: F.sum(value).over(rows.rowsBetween(_FIRST, 0)),
        summary=F.sum(value),
        across=lambda summary, window: F.sum(summary).over(
            window.rowsBetween(_FIRST, -1)
        ),
        combine=lambda local_sum, preceding_sum: local_sum
        + coalesce(preceding_sum, lit(0)),
    )


def row_number() -> WindowMeasure:
    """Return the 1-based row number within the group as a 64-bit integer."""
    return running_sum(lit(1))


def running_max(value: Column | str) -> WindowMeasure:
    """Return the cumulative maximum, including the current row."""
    return WindowMeasure(
        within=lambda rows: F.max(value).over(rows.rowsBetween(_FIRST, 0)),
        summary=F.max(value),
        across=lambda summary, window: F.max(summary).over(
            window.rowsBetween(_FIRST, -1)
        ),
        combine=greatest,
    )


def group_sum(value: Column | str) -> WindowMeasure:
    """Return the sum of a value over the entire group."""
    return WindowMeasure(
        within=lambda rows: F.sum(value).over(rows.rowsBetween(_FIRST, _LAST)),
        summary=F.sum(value),
        across=lambda summary, window: F.sum(summary).over(
            window.rowsBetween(_FIRST, _LAST)
        ),
        combine=lambda local_sum, group_total: coalesce(group_total, local_sum),
    )


def lag_value(value: Column | str) -> WindowMeasure:
    """Return the previous row's value of a non-null column, or null for the first row of a group."""
    return WindowMeasure(
        within=lambda rows: lag(value).over(rows),
        summary=max_by(value, "_position"),
        across=lambda summary, window: lag(summary).over(window),
        combine=coalesce,
    )


def lead_value(value: Column | str) -> WindowMeasure:
    """Return the next row's value of a non-null column, or null for the last row of a group."""
    return WindowMeasure(
        within=lambda rows: lead(value).over(rows),
        summary=min_by(value, "_position"),
        across=lambda summary, window: lead(summary).over(window),
        combine=coalesce,
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Grouped, ordered rows to apply window functions to. Create with :func:`ordered_groups`."""

    _rows: DataFrame
    _keys: Sequence[str]
    _order: Sequence[Column | str]

    def measure(self, **measures: WindowMeasure) -> "OrderedGroups":
        """Add one column per measure. Later calls may build on these columns without a new shuffle."""
        if "_slice" not in self._rows.columns:
            group_window = Window.partitionBy(*self._keys).orderBy(*self._order)
            columns = {
                name: measure.within(group_window) for name, measure in measures.items()
            }
            return replace(self, _rows=self._rows.withColumns(columns))

        slice_keys = [*self._keys, "_slice"]
        slice_window = Window.partitionBy(*slice_keys).orderBy(*self._order)
        # Safe to broadcast: there are at most 2 * MAX_SLICES boundaries, and each adds at most two rows.
        joined_df = join_null_safe(
            self._rows, broadcast(self._carried(measures)), slice_keys, "left"
        )
        columns = [
            measure.combine(
                measure.within(slice_window), col(f"_carried.{name}")
            ).alias(name)
            for name, measure in measures.items()
        ]
        return replace(self, _rows=joined_df.select(*self._rows.columns, *columns))

    def where(self, condition: Column) -> "OrderedGroups":
        """Filter rows by the condition. Subsequent measures only see the remaining rows."""
        return replace(self, _rows=self._rows.where(condition))

    @property
    def rows(self) -> DataFrame:
        """The DataFrame with all measure columns added so far."""
        return self._rows.drop("_slice")

    def _carried(self, measures: dict[str, WindowMeasure]) -> DataFrame:
        """Compute the values that each slice of a split group needs from the group's other slices."""
        summaries_df = (
            self._rows.where(col("_slice").isNotNull())
            .withColumn("_position", _position(self._keys, self._order))
            .groupBy(*self._keys, "_slice")
            .agg(*(measure.summary.alias(name) for name, measure in measures.items()))
        )
        cross_slice_window = Window.partitionBy(*self._keys).orderBy("_slice")
        carry_cols = (
            measure.across(col(name), cross_slice_window).alias(name)
            for name, measure in measures.items()
        )
        return summaries_df.select(
            *self._keys, "_slice", struct(*carry_cols).alias("_carried")
        )


def ordered_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    merge_copies: bool = False,
) -> OrderedGroups:
    """Group rows by ``keys``, which may be empty, and sort each group by the ``order`` expressions.

    The sort is ascending with nulls first. Negate a number to sort descending; see also :func:`nulls_last`.
    Rows must be unique on the keys and order expressions, except for exact duplicates removed by ``merge_copies``.
    The input is read twice, so materialize it first if it is expensive to compute.
    """
    sort_key = _position(keys, order)
    boundaries = _find_cuts(rows.select(sort_key.alias("position")))
    if merge_copies:
        # If no group is large, even counting duplicates, deduplication can share the window's shuffle.
        rows = (
            rows.repartition(*keys) if keys and boundaries is None else rows
        ).distinct()
    if boundaries is None:
        return OrderedGroups(rows, keys, order)
    # Materialize so the binary search runs only once. Otherwise Spark would inline it into every later
    # filter on the slice, where the expression grows exponentially with the number of search steps.
    return OrderedGroups(
        materialize(_assign_slices(rows, sort_key, *boundaries)), keys, order
    )


def nulls_last(name: str) -> tuple[Column, Column]:
    """Return expressions that sort a column ascending with nulls last."""
    return col(name).isNull(), col(name)


def with_rank(
    rows: DataFrame,
    name: str,
    keys: Sequence[str],
    rank_by: Column,
    id_cols: Sequence[str],
) -> DataFrame:
    """Rank the rows of each group by a non-null ascending value. Ties share a rank and leave a gap.

    ``id_cols`` uniquely identify each row, so that even a large set of tied rows can be split into slices.
    """
    is_new_rank = ~col("_before").eqNullSafe(rank_by)
    return (
        ordered_groups(rows, keys, [rank_by, *id_cols])
        .measure(_place=row_number(), _before=lag_value(rank_by))
        .measure(**{name: running_max(when(is_new_rank, col("_place")))})
        .rows.drop("_place", "_before")
    )


def top_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    rank: str,
) -> DataFrame:
    """Return the first k rows of each group, numbered from 1 in the ``rank`` column.

    Spark pushes this limit down to each task before the shuffle, so large groups need no slicing.
    """
    ranked_df = rows.withColumn(
        rank, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked_df.where(col(rank) <= k)


def first_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(rows, keys, order, 1, "_rank").drop("_rank")


def _position(keys: Sequence[str], order: Sequence[Column | str]) -> Column:
    """Build a composite sort key that orders rows by group, then by the order expressions."""
    group_key = struct(*keys) if keys else lit(0)
    order_cols = (
        as_column(expr).alias(f"by_{index}") for index, expr in enumerate(order)
    )
    return struct(group_key.alias("group"), *order_cols)


def _find_cuts(sort_keys_df: DataFrame) -> tuple[Column, int] | None:
    """Return the sorted slice boundaries and an upper bound on their count, or None if no slicing is needed."""
    sample_fraction = SAMPLES_PER_SLICE / MIN_SLICE_ROWS
    with cached(sort_keys_df.sample(fraction=sample_fraction, seed=0)) as sample_df:
        sample_size, max_group_size = (
            sample_df.groupBy("position.group")
            .count()
            .agg(F.sum("count"), F.max("count"))
            .first()
        )
        if not sample_size:
            return None
        target_slices = min(
            MAX_SLICES,
            SLICES_PER_PARTITION * get_shuffle_partitions(sort_keys_df.sparkSession),
        )
        subsample_fraction = min(1.0, target_slices * SAMPLES_PER_SLICE / sample_size)
        if max_group_size * subsample_fraction < 2 * SAMPLES_PER_SLICE:
            return None
        max_boundaries = min(2 * target_slices, sample_size // SAMPLES_PER_SLICE)
        return (
            _select_slice_boundaries(
                sample_df.sample(fraction=subsample_fraction, seed=1), max_boundaries
            ),
            max_boundaries,
        )


def _select_slice_boundaries(sample_df: DataFrame, max_boundaries: int) -> Column:
    """Pick evenly spaced sort keys per group from a sample of up to about MAX_SLICES * SAMPLES_PER_SLICE rows."""
    sorted_keys = sort_array(collect_list("position"))
    slice_starts = F.filter(
        sorted_keys, lambda _, index: (index + 1) % SAMPLES_PER_SLICE == 0
    )
    per_group_df = sample_df.groupBy("position.group").agg(slice_starts.alias("cuts"))
    boundaries_df = per_group_df.agg(
        F.slice(sort_array(flatten(collect_list("cuts"))), 1, max_boundaries).alias(
            "cuts"
        )
    )
    return materialize(boundaries_df).scalar()


def _assign_slices(
    rows: DataFrame, sort_key: Column, boundaries: Column, max_boundaries: int
) -> DataFrame:
    """Add ``_slice``: the number of boundaries at or before the row, or null if its group is not split."""
    slice_index = col("_slice")
    rows = rows.withColumns(
        {"_cuts": boundaries, "_position": sort_key, "_slice": lit(0)}
    )
    # Binary search, unrolled so that it stays within Spark's codegen.
    for power in reversed(range(max_boundaries.bit_length())):
        candidate_index = slice_index + 2**power
        is_at_or_after = get("_cuts", candidate_index - 1) <= col("_position")
        rows = rows.withColumn(
            "_slice", when(is_at_or_after, candidate_index).otherwise(slice_index)
        )
    lower_bound = get("_cuts", slice_index - 1)
    upper_bound = get("_cuts", slice_index)
    is_group_split = col("_position.group").isin(lower_bound.group, upper_bound.group)
    return rows.withColumn("_slice", when(is_group_split, slice_index)).drop(
        "_cuts", "_position"
    )
