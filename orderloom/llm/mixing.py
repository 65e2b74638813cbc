"""Mix sources to target weights by upsampling or downsampling their documents. Runs entirely in the JVM."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    create_map,
    explode,
    explode_outer,
    floor,
    isnull,
    least,
    lit,
    regexp_count,
    sequence,
    shiftrightunsigned,
    struct,
    to_json,
    try_element_at,
    when,
    xxhash64,
)

from orderloom.llm.documents import unpack_columns
from orderloom.llm.words import WHITESPACE_DELIMITED
from orderloom.operators.joins import join_lookup
from orderloom.operators.ordered import ordered_groups, row_number, running_sum
from orderloom.sources.scratch import materialize

# Weights keyed by source name, or a sequence assigned round-robin to sources in code point order, nulls last.
Weights = Mapping[str | None, float] | Sequence[float]

MAX_REPEATS = 3.0

_DRAW_BITS = 53


def word_count(text: Column | str = "text") -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WHITESPACE_DELIMITED.pattern)), lit(0)).cast(
        "long"
    )


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    size: Column | None = None,
    scale: float = 1.0,
    max_repeats: float = MAX_REPEATS,
) -> DataFrame:
    """Return one row per ``source`` with its ``source_size``, ``weight``, ``target`` and sampling ``rate``.

    ``size`` is a document's token count and defaults to its word count; null counts as 0. A token budget
    of ``scale`` times the total size is allocated by weight. Each target is capped at ``max_repeats`` times
    its source's size, and the excess is redistributed by weight to the other sources, up to their caps.
    Null is treated as a regular source. A source with no weight or no tokens gets a target and rate of 0.
    """
    size = word_count() if size is None else size
    by_source = docs.groupBy(col("source").cast("string").alias("source"))
    sizes = materialize(
        by_source.agg(coalesce(F.sum(size), lit(0)).alias("source_size"))
    )
    sources = materialize(_with_weights(sizes, weights))
    uncapped_target = col("weight") * _solve_tokens_per_weight(
        sources, scale, max_repeats
    )
    rate = when(
        col("source_size") > 0,
        least(uncapped_target / col("source_size"), lit(max_repeats)),
    )
    return sources.withColumns(
        {
            "target": least(uncapped_target, max_repeats * col("source_size")),
            "rate": rate.otherwise(0.0),
        }
    )


def apply_mix(
    docs: DataFrame,
    plan: DataFrame,
    key: Sequence[str] = ("doc_id", "text"),
    seed: int = 0,
    keep_unused: bool = False,
) -> DataFrame:
    """Emit each document floor(rate) times, plus once more with probability rate - floor(rate).

    Adds a 1-based ``copy`` index and the source's ``source_size`` and ``target``. Sampling uses a hash of
    the seed and the ``key`` columns, so it is deterministic across reruns, task retries and partitionings.
    Nulls hash like any other value. Duplicate rows each count but get the same sample value. With
    ``keep_unused``, a document that is not sampled appears once, with a null ``copy``.

    The plan is broadcast if its measured size is small enough. Otherwise large sources are salted.
    """
    source_key = to_json(array(col("source").cast("string"))).alias("source_key")
    sample_value = (
        shiftrightunsigned(xxhash64(lit(seed), *key), 64 - _DRAW_BITS) / 2**_DRAW_BITS
    )
    packed = docs.select(
        struct("*").alias("row"), source_key, sample_value.alias("draw")
    )
    with_rates = join_lookup(
        packed, plan.select(source_key, "source_size", "target", "rate"), "source_key"
    )
    n_copies = (
        floor("rate") + (col("draw") < col("rate") - floor("rate")).cast("long")
    ).cast("int")
    copy_indices = when(n_copies > 0, sequence(lit(1), n_copies))
    sampled = with_rates.withColumn(
        "copy", explode_outer(copy_indices) if keep_unused else explode(copy_indices)
    )
    return unpack_columns(sampled, "source_size", "target", "copy")


def mix_sources(
    docs: DataFrame, weights: Weights, seed: int = 0, **options
) -> DataFrame:
    """Resample documents to the target weights, leaving row contents unchanged. Options go to :func:`plan_mix`."""
    plan = plan_mix(docs, weights, **options)
    packed = docs.select("doc_id", "text", "source", struct("*").alias("document"))
    return apply_mix(packed, plan, seed=seed).select("document.*")


def _with_weights(sizes: DataFrame, weights: Weights) -> DataFrame:
    values = [
        float(weight)
        for weight in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or min(values) < 0:
        raise ValueError("give at least one weight, and none below 0")
    if isinstance(weights, Mapping):
        map_args = [
            lit(arg)
            for name in weights.keys() - {None}
            for arg in (name, float(weights[name]))
        ]
        weight_by_name = try_element_at(
            create_map(*map_args).cast("map<string, double>"), "source"
        )
        weight = when(col("source").isNull(), float(weights.get(None, 0))).otherwise(
            weight_by_name
        )
        return sizes.withColumn("weight", coalesce(weight, lit(0.0)))
    numbered = (
        ordered_groups(sizes, [], [isnull("source"), "source"])
        .measure(place=row_number())
        .rows
    )
    return numbered.withColumn(
        "weight", lit(values)[(col("place") - 1) % len(values)]
    ).drop("place")


def _solve_tokens_per_weight(
    sources: DataFrame, scale: float, max_repeats: float
) -> float:
    """Return the tokens allocated per unit of weight after redistributing all excess (water-filling).

    Sources reach their caps in order of size per weight. For each source, assume that only those before
    it are capped and split the remaining budget by weight. A wrong assumption gives some source more than
    its cap or its weighted share, which underestimates the result, so the maximum is the solution.
    """
    has_weight = col("weight") > 0
    total, eligible_size = sources.select(
        F.sum("source_size"), F.sum(when(has_weight, col("source_size")))
    ).first()
    if not eligible_size:
        return 0.0
    by_ratio_desc = ordered_groups(
        sources.where(has_weight), [], [-col("source_size") / col("weight"), "source"]
    )
    uncapped_sums = by_ratio_desc.measure(
        open_size=running_sum("source_size"), open_weight=running_sum("weight")
    ).rows
    remaining_budget = scale * total - max_repeats * (eligible_size - col("open_size"))
    return uncapped_sums.select(F.max(remaining_budget / col("open_weight"))).first()[0]
