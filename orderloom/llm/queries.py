"""Predefined reports that run the operators on the ``documents``, ``benchmark`` and ``conversations`` tables.

Each report has one row per document or conversation. Long outputs are hashed so that runs are easy to compare.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    crc32,
    length,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from orderloom.llm.chat import ChatTemplate, expand_replies, extract_trained_text
from orderloom.llm.decontamination import find_contamination
from orderloom.llm.documents import store
from orderloom.llm.licenses import scan_licenses
from orderloom.llm.line_dedup import dedup_lines
from orderloom.llm.masked_lm import fit_masked_lm, score_documents
from orderloom.llm.mixing import Weights, apply_mix, plan_mix, word_count
from orderloom.llm.near_dedup import NearDedupSettings, cluster_near_duplicates
from orderloom.llm.repetition import measure_repetition
from orderloom.llm.substring_dedup import dedup_substrings
from orderloom.llm.token_files import read_token_files, write_token_files
from orderloom.sources.dataset import read_table
from orderloom.sources.scratch import new_scratch_path

SOURCE_WEIGHTS = (1, 2, 3)
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1


def source_mix(
    spark: SparkSession, data_dir: str, weights: Weights = SOURCE_WEIGHTS
) -> DataFrame:
    """Report each document's word count, its source's size and target, and the words it contributes to the mix."""
    doc_sizes = store(
        read_table(spark, data_dir, "documents").select(
            monotonically_increasing_id().alias("number"),
            "doc_id",
            "source",
            xxhash64("text").alias("text_hash"),
            word_count().alias("size"),
        )
    )
    mixed = apply_mix(
        doc_sizes,
        plan_mix(doc_sizes, weights, col("size")),
        key=["doc_id", "text_hash"],
        keep_unused=True,
    )
    report_cols = ["doc_id", "size", "source_size", "target"]
    copy_counts = mixed.groupBy("number", "source", *report_cols).agg(
        count("copy").alias("copies")
    )
    return copy_counts.select(
        *report_cols, (col("size") * col("copies")).alias("taken"), "source", "copies"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document overlap benchmark passages, and which items they match."""
    contamination = find_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the license notices found in each document and their positions."""
    return scan_licenses(_read_documents(spark, data_dir)).drop("text")


def pseudo_likelihood_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a masked language model trained on the whole corpus."""
    docs = _read_documents(spark, data_dir)
    return score_documents(docs, fit_masked_lm(docs)).drop("text")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's lines removed as exact or near duplicates of earlier lines, and a digest of the rest."""
    return dedup_lines(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_lines",
        size("removed_lines").cast("long").alias("n_removed"),
        "removed_lines",
        sha2("text", 256).alias("kept_sha256"),
    )


def token_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize the corpus and report each document's offset and checksum in the token files."""
    return token_checksums(
        _read_documents(spark, data_dir),
        new_scratch_path(spark, "tokens"),
        tokenizer_dir,
    )


def deduplicated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's count of words removed as duplicates of earlier documents, and a digest of the rest."""
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), r"\s{2,}|[\x09-\x0D]", " ")
    )
    deduplicated = dedup_substrings(_read_documents(spark, data_dir))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def near_duplicates(
    spark: SparkSession, data_dir: str, shingle_words: int = 2
) -> DataFrame:
    """Report each document's near-duplicate cluster and whether the document is kept."""
    return cluster_near_duplicates(
        _read_documents(spark, data_dir), NearDedupSettings(shingle_words)
    )


def repetition_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's repetition metrics and whether it passes the quality rules."""
    return measure_repetition(_read_documents(spark, data_dir)).drop("text")


def token_checksums(
    docs: DataFrame, output_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write documents as token files, read them back, and report each document's offset and checksum.

    The tokenizer is loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    write_token_files(docs, output_dir, tokenizer_file, END_ID, word_by_word=True)
    tokenized = read_token_files(docs.sparkSession, output_dir)
    return tokenized.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def chat_checksums(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Report each conversation's turns and trained text, computed only from its expanded training examples."""
    examples = expand_replies(turns, template).select(
        "conv_id",
        "example",
        "part",
        length("text").alias("chars"),
        when(col("is_last"), template.parse(col("text"))).alias("turns"),
        extract_trained_text(template).alias("trained"),
    )
    serialized_turns = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return examples.groupBy("conv_id").agg(
        F.sum(array_size("turns")).alias("n_turns"),
        _ordered_digest("part", array_join(serialized_turns, "")).alias("turns_sha256"),
        coalesce(F.sum(length("trained")), lit(0)).alias("loss_chars"),
        _ordered_digest("example", col("trained")).alias("loss_sha256"),
        F.sum("chars").alias("formatted_chars"),
        count("trained").alias("n_replies"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _ordered_digest(order_col: str, text: Column) -> Column:
    sorted_parts = sort_array(
        collect_list(when(text.isNotNull(), struct(order_col, text.alias("text"))))
    )
    return sha2(array_join(sorted_parts["text"], ""), 256)
