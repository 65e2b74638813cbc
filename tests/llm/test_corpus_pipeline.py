from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, when

import corpus_pipeline
from orderloom.sources.scratch import materialize
from tests.llm.support import (
    make_documents_df,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows

LEAKED_TEXT = generate_text(30, seed=77)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write a corpus of clean documents 0 to 9, one document for each filter to drop, and the edge cases."""
    path = tmp_path_factory.mktemp("corpus")
    rows = [(seed, generate_text(200, seed)) for seed in range(10)]
    rows += [
        (20, "spam " * 100),
        (21, generate_text(200, 3) + " more"),
        (22, f"{generate_text(90, 22)} {LEAKED_TEXT}"),
        *edge_case_documents(),
    ]
    docs = make_documents_df(spark, rows).withColumn(
        "source", when(col("doc_id") < 30, "small")
    )
    with_conflicting_columns(docs, "kept", "contaminated", "copy").write.parquet(
        f"{path}/documents.parquet"
    )
    make_documents_df(spark, [(1, LEAKED_TEXT)]).toDF("item_id", "text").write.parquet(
        f"{path}/benchmark.parquet"
    )
    return str(path)


def test_each_stage_processes_previous_stage_output(spark, folder):
    docs = input_df = spark.read.parquet(f"{folder}/documents.parquet")
    id_counts = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        docs = materialize(stage(spark, docs, folder))
        id_counts.append(Counter(doc_id for (doc_id,) in collect_rows(docs, "doc_id")))
    # Id 9005 has two distinct texts, one of which is duplicated.
    clean_ids = [*range(10), None, 9005, 9005, 9007]
    assert id_counts[0] == Counter([*clean_ids, 21, 22, 9005, 9006])
    assert id_counts[1] == Counter([*clean_ids, 22])
    assert id_counts[2] == Counter(clean_ids)
    assert id_counts[3] == id_counts[4] == Counter([*clean_ids, *range(10), *range(10)])
    pipeline_output = corpus_pipeline.run(spark, folder)
    assert_same_rows(
        collect_rows(pipeline_output.drop("token_folder")),
        collect_rows(docs.drop("token_folder")),
    )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_empty_input(spark, folder, name):
    empty_df = materialize(
        spark.read.parquet(f"{folder}/documents.parquet").where(lit(False))
    )
    assert dict(corpus_pipeline.STAGES)[name](spark, empty_df, folder).collect() == []
