"""Turn raw documents into token files: quality filtering, near-deduplication, decontamination, mixing and tokenization.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory containing the
``documents`` and ``benchmark`` tables. All stages except the last return rows of ``docs`` with the same schema.
Every stage processes texts of any length without truncation and returns empty output for empty input. Columns
other than ``doc_id``, ``text`` and ``source`` have no effect, regardless of their names and values.

When run as a script, it takes the data directory and a new output directory for the last stage's report.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from orderloom.llm.decontamination import drop_contaminated
from orderloom.llm.documents import store
from orderloom.llm.mixing import mix_sources
from orderloom.llm.near_dedup import drop_near_duplicates
from orderloom.llm.queries import SOURCE_WEIGHTS, token_checksums
from orderloom.llm.repetition import drop_repetitive
from orderloom.session import build_session
from orderloom.sources.dataset import read_table
from orderloom.sources.scratch import new_scratch_path


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or too repetitive.

    Null and blank texts count as too short. The filter depends only on the text, so duplicate rows are
    kept or dropped together and null IDs have no effect.
    """
    return drop_repetitive(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents at 80% similarity of five-word shingles and keep the smallest ID in each cluster.

    Rows with a null ID or no words are never matched and are kept. Different texts sharing an ID count as one
    document and are kept or dropped together. Rows are also deduplicated on ID and text, treating nulls as equal.
    """
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item in full.

    Null and blank texts are kept, and items with no words match nothing. The filter depends only on the text,
    so duplicate rows are kept or dropped together and null IDs have no effect.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero to three times to approximate the target source weights. Null counts as a source.

    Null and blank texts have zero weight and are sampled at their source's rate; sources with no words are
    excluded. Duplicates on ID, text and source (treating nulls as equal) all count and are sampled equally often.
    """
    return mix_sources(docs, SOURCE_WEIGHTS)


def write_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write all rows to token files in the shared scratch directory and return each row's position and checksum.

    Duplicates are included. A null or blank text is encoded as just the end token. Rows with a null ID sort
    last, and different texts sharing an ID are ordered by hash.
    """
    token_dir = new_scratch_path(spark, "tokens")
    return token_checksums(docs, token_dir).withColumn("token_folder", lit(token_dir))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("source_mix", mix_to_weights),
    ("token_output", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, materializing each result as Parquet in the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "report", help="a new folder for each document's place in the token files"
    )
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.data).write.parquet(
        arguments.report
    )
