"""Line deduplication using a deletion-neighbourhood join. Runs entirely in the JVM.

A variant is the prefix and suffix left by splitting a line at one position, optionally deleting the
character there. Two lines are within edit distance 1 if and only if they share a variant. This holds for
all lines of a variant, so each is compared only with the earliest, which avoids generating pairs.

A line has two variants per character, and hashing each in full would take quadratic time. Instead, a
variant is keyed by the block that contains its split position and by a hash of that block's context (the
rest of the line). If no other line has the same context, the block's variants cannot match and are never
generated. This pruning is applied to line halves first, then to blocks of about sqrt(length) characters.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    ceil,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    get,
    greatest,
    left,
    length,
    levenshtein,
    lit,
    md5,
    posexplode,
    right,
    sequence,
    sort_array,
    split,
    sqrt,
    struct,
    substr,
    transform,
    unhex,
    when,
    xxhash64,
)

from orderloom.llm.documents import (
    pack_columns,
    filter_duplicate_keys,
    store,
    unpack_columns,
)
from orderloom.llm.words import WHITESPACE_DELIMITED
from orderloom.operators.joins import join_salted

_DOCUMENT_KEYS = ["doc_id", "text_hash"]


def dedup_lines(docs: DataFrame, min_chars: int = 1) -> DataFrame:
    """Remove each line that is within edit distance 1 of an earlier line in the corpus.

    Lines are split on line feeds. An edit inserts, deletes or replaces one code point. Lines are ordered
    by ``doc_id``, then by line number, and are compared against the input, so the earlier line may itself
    be removed. Blank lines and lines shorter than ``min_chars`` are excluded from matching and always kept.

    ``text`` holds the remaining lines, and is empty if there are none. ``n_lines`` is the input line
    count, and ``removed_lines`` lists the 0-based numbers of the removed lines.

    A null text stays null and has no lines. A row with a null ``doc_id`` cannot be ordered, so it is left
    unchanged and does not affect other rows. Duplicate rows count as one document and get the same result.
    Different texts with the same id are ordered by their hash.
    """
    rows = pack_columns(docs).withColumn("text_hash", xxhash64("text"))
    occurrences = store(_hash_lines(rows, min_chars))
    earliest = F.min(struct("position", "halves"))
    distinct_lines = store(
        occurrences.groupBy("digest").agg(
            earliest["position"].alias("first"),
            earliest["halves"].alias("halves"),
            count("*").alias("uses"),
        )
    )
    repeated_lines = distinct_lines.where(col("uses") > 1).select("digest", "first")
    exact_duplicates = join_salted(
        occurrences.drop("halves"), repeated_lines, "digest"
    ).where(col("first") < col("position"))
    near_duplicates = _verify_near_duplicate_lines(
        _find_shared_blocks(_find_candidate_lines(distinct_lines, rows))
    )
    removed_lines = _collect_line_numbers(
        exact_duplicates.select("position").union(near_duplicates), "removed_lines"
    )
    return _remove_lines(rows, store(removed_lines))


def _hash_lines(rows: DataFrame, min_chars: int) -> DataFrame:
    """Return each eligible line's ``position``, ``digest``, and prefix and suffix hashes (``halves``)."""
    lines = (
        rows.where(col("doc_id").isNotNull())
        .select(
            *_DOCUMENT_KEYS, posexplode(split("text", "\n")).alias("number", "line")
        )
        .withColumn("length", length("line"))
        .where(
            (col("length") >= min_chars)
            & col("line").rlike(WHITESPACE_DELIMITED.pattern)
        )
    )
    half_hashes = [
        xxhash64(
            shorter_length,
            lit(side),
            substring_func("line", (shorter_length / 2).cast("int")),
        )
        for shorter_length in _shorter_lengths()
        for side, substring_func in enumerate((left, right))
    ]
    return lines.select(
        _position_struct(),
        _digest("line").alias("digest"),
        array(*half_hashes).alias("halves"),
    )


def _find_candidate_lines(distinct_lines: DataFrame, rows: DataFrame) -> DataFrame:
    """Return the first ``position`` and the text of each distinct ``line`` that shares a half with another line."""
    half_hashes = distinct_lines.select(
        col("first").alias("position"), explode("halves").alias("half")
    )
    candidate_numbers = store(
        _collect_line_numbers(filter_duplicate_keys(half_hashes, "half"), "numbers")
    )
    candidate_docs = (
        rows.drop("row")
        .join(candidate_numbers.hint("shuffle_hash"), _DOCUMENT_KEYS)
        .withColumn("lines", split("text", "\n"))
    )
    candidate_lines = candidate_docs.select(
        *_DOCUMENT_KEYS, "lines", explode("numbers").alias("number")
    )
    return store(
        candidate_lines.select(_position_struct(), get("lines", "number").alias("line"))
    )


def _find_shared_blocks(lines: DataFrame) -> DataFrame:
    """Return each ``block`` whose context is shared with another line, with the context's digest as ``around``."""
    shorter_length = col("shorter")
    block_width = ceil(sqrt("shorter")).cast("int")
    block_bounds = (
        lines.withColumn("length", length("line"))
        .withColumn("shorter", explode(array(*_shorter_lengths())))
        .where(shorter_length > 0)
        .withColumn(
            "before", explode(sequence(lit(0), shorter_length - 1, block_width))
        )
        .withColumn(
            "after", greatest(shorter_length - col("before") - block_width, lit(0))
        )
    )
    context = concat_ws(
        ":", "shorter", "before", left("line", "before"), right("line", "after")
    )
    block = substr(
        "line", col("before") + 1, col("length") - col("before") - col("after")
    )
    blocks = store(
        block_bounds.select(
            "position", _digest(context).alias("around"), block.alias("block")
        )
    )
    return store(filter_duplicate_keys(blocks, "around").drop("uses"))


def _verify_near_duplicate_lines(blocks: DataFrame) -> DataFrame:
    """Return the ``position`` of each line verified to be within edit distance 1 of a variant's earliest line."""
    suffix = substr("block", col("place") + col("deleted") + 1)
    variants = (
        blocks.withColumn("deleted", explode(lit([0, 1])))
        .withColumn(
            "place", explode(sequence(lit(0), length("block") - col("deleted")))
        )
        .select(
            *blocks.columns,
            xxhash64("around", "place", left("block", "place"), suffix).alias("variant")
        )
    )
    shared_variants = filter_duplicate_keys(
        variants, "variant", F.min(struct(*blocks.columns)).alias("earliest")
    )
    # Given the same context, the edit distance between two lines equals that between their blocks.
    is_near_duplicate = (col("around") == col("earliest.around")) & (
        levenshtein("block", "earliest.block") <= 1
    )
    return shared_variants.where(
        (col("earliest.position") < col("position")) & is_near_duplicate
    ).select("position")


def _remove_lines(rows: DataFrame, removed_lines: DataFrame) -> DataFrame:
    joined = rows.join(
        removed_lines.hint("shuffle_hash"), _DOCUMENT_KEYS, "left"
    ).withColumn("lines", split("text", "\n"))
    remaining_numbers = array_except(
        sequence(lit(0), array_size("lines") - 1), "removed_lines"
    )
    deduplicated_text = array_join(
        transform(remaining_numbers, lambda number: get("lines", number)), "\n"
    )
    result_cols = {
        "text": when(col("removed_lines").isNull(), col("text")).otherwise(
            deduplicated_text
        ),
        "n_lines": coalesce(array_size("lines"), lit(0)).cast("long"),
        "removed_lines": coalesce("removed_lines", array()),
    }
    return unpack_columns(joined.withColumns(result_cols), *result_cols)


def _collect_line_numbers(lines: DataFrame, output_col: str) -> DataFrame:
    return (
        lines.select("position.*")
        .groupBy(*_DOCUMENT_KEYS)
        .agg(sort_array(collect_set("number")).alias(output_col))
    )


def _shorter_lengths() -> tuple[Column, Column]:
    """Return the possible lengths of the shorter line in a near-duplicate pair. Both lines are split by that length."""
    return col("length") - 1, col("length")


def _position_struct() -> Column:
    return struct(*_DOCUMENT_KEYS, "number").alias("position")


def _digest(text: Column | str) -> Column:
    return unhex(md5(text))
