"""Test helpers and small corpora, including the edge cases that every operator must handle."""

import random
import re
import string
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.support import assert_same_rows, collect_rows

Document = tuple[int | None, str | None]

PYTHON_OPERATOR_PATTERN = "Python|Pandas|Arrow"

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(n_words: int, seed: int, vocabulary: int = 5000) -> str:
    """Generate reproducible text from synthetic words, some with accented characters."""
    word_ids = random.Random(seed).choices(range(vocabulary), k=n_words)
    return " ".join(
        f"{'wé' if word_id % 7 == 0 else 'w'}{word_id}" for word_id in word_ids
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def edge_case_documents() -> list[Document]:
    """Return null, blank, Unicode and very long texts, null and duplicate ids, and duplicate rows. Ids start at 9000."""
    shared_text = generate_text(40, seed=9000)
    return [
        (9000, None),
        (9001, ""),
        (9002, " \t\r\n\x0b\x0c "),
        (9003, "one"),
        (9004, "É é 😀 \x00   İß\x1c\x85 é " * 4),
        (9005, shared_text),
        (9005, shared_text),
        (9005, generate_text(30, seed=9001)),
        (9006, f"\n\n{shared_text}\r\n"),
        (None, shared_text),
        (None, None),
        (9007, generate_text(70_000, seed=9002)),
    ]


def make_documents_df(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def sample_documents(data_root: Path, *extra_columns: str) -> list[tuple]:
    return collect_rows(
        pq.read_table(data_root / "sf0.01/documents.parquet"),
        "doc_id",
        "text",
        *extra_columns,
    )


def with_conflicting_columns(rows: DataFrame, *output_columns: str) -> DataFrame:
    """Add columns whose names collide with an operator's output and internal columns."""
    internal_columns = (
        "row",
        "shard",
        "text_hash",
        "node",
        "position",
        "line",
        "lines",
        "rate",
        "draw",
        "part",
        "place",
    )
    conflicting_columns = {
        name: lit("mine")
        for name in (*internal_columns, *output_columns, "dotted.name")
    }
    return rows.withColumns(
        conflicting_columns | {"tags": create_map(lit("a"), lit(1))}
    )


def assert_columns_pass_through(
    result: DataFrame, input_df: DataFrame, replaced: Sequence[str] = ()
) -> None:
    """Assert that the input columns come first and keep their values, unless they are replaced."""
    assert result.columns[: len(input_df.columns)] == input_df.columns
    assert len(set(result.columns)) == len(result.columns)
    before, after = input_df.first(), result.first()
    assert all(
        after[name] == before[name]
        for name in set(input_df.columns) - {"doc_id", "text", "source", *replaced}
    )
    assert all(after[name] != "mine" for name in replaced)


def assert_matches_sql(result: DataFrame, query: str, data_dir: Path) -> None:
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = pa.table(connection.sql(query))
    actual = result.toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(collect_rows(actual), collect_rows(expected))
