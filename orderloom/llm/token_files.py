"""Store a tokenized corpus as compressed binary files that support random access during training.

The output folder contains:

* ``tokens/``: the concatenated token ids of all documents, in the format of :mod:`orderloom.llm.planes`;
* ``files/``: a Parquet index of each ``file`` with its ``n_ids`` and its corpus offset, ``ids_before``;
* ``documents/``: a Parquet index of each ``doc_id`` with its ``file``, ``offset`` in that file and ``n_tokens``.

Each task attempt writes uniquely named token files, and Spark commits the index rows of only one
attempt. A lost executor can therefore leave an orphaned file, but the index never references a bad one.
"""

import os
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain
from pathlib import Path
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    floor,
    spark_partition_id,
    xxhash64,
)

from orderloom.llm.arrays import counts_to_offsets
from orderloom.llm.documents import (
    SHUFFLE_CLEANUP_CONF,
    SMALL_ARROW_BATCH_CONF,
    WorkerSingleton,
    default_settings,
    pack_columns,
)
from orderloom.llm.encoding import TextEncoder, WordEncoder
from orderloom.llm.planes import PlaneLayout, PlaneReader, PlaneWriter
from orderloom.llm.words import iter_text_chunks
from orderloom.operators.ordered import ordered_groups, running_sum
from orderloom.session import get_shuffle_partitions
from orderloom.sources.files import Location

# A task rolls over to a new file once the current one reaches this many token ids.
IDS_PER_FILE = 2**27

_ENCODED_AT_ONCE = 2**18
_READ_AT_ONCE = 2**20
_DOCUMENT_INDEX_SCHEMA = "doc_id long, file string, offset long, n_tokens long"
_FILE_INDEX_SCHEMA = "file string, n_ids long, ids_before long"
_READ_RESULT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    word_by_word: bool = False,
    plane_bits: int = 8,
    chunk_ids: int = 2**16,
    file_ids: int = IDS_PER_FILE,
) -> None:
    """Tokenize each text in full, append ``end_id``, and write the token ids in ascending ``doc_id`` order.

    The folder must be new and on storage that executors can access through Arrow: a shared mount,
    HDFS, S3 or GCS. Set ``word_by_word`` for a tokenizer that drops whitespace; see
    :class:`~orderloom.llm.encoding.WordEncoder`. ``plane_bits`` is the plane width in bits, either 1 or 8.

    A null or empty text produces only ``end_id``. Rows with a null ``doc_id`` sort last. Duplicate rows
    are preserved, and different texts with the same id are ordered by text hash.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    if Location(spark, folder).names():
        raise FileExistsError(f"{folder} is not empty")
    build_encoder = partial(
        WordEncoder if word_by_word else TextEncoder,
        Path(tokenizer_file).read_text(encoding="utf-8"),
    )
    max_token_id = max(end_id, *build_encoder().tokenizer.get_vocab().values())
    layout = PlaneLayout(chunk_ids, max_token_id.bit_length(), plane_bits)
    Location(spark, f"{folder}/tokens").make_folder()

    sort_keys = [asc_nulls_last("doc_id"), "text_hash"]
    sorted_docs = (
        pack_columns(docs)
        .select(
            "doc_id",
            "text",
            xxhash64("text").alias("text_hash"),
            spark_partition_id().alias("origin"),
        )
        # Including the source partition id lets range partitioning split a large group of duplicate rows.
        .repartitionByRange(*sort_keys, "origin")
        .sortWithinPartitions(*sort_keys)
    )
    write_partition = partial(
        _write_partition,
        WorkerSingleton(spark, build_encoder),
        end_id,
        _resolve_tokens_uri(spark, folder),
        layout,
        file_ids,
    )
    with default_settings(spark, SHUFFLE_CLEANUP_CONF | SMALL_ARROW_BATCH_CONF):
        sorted_docs.mapInArrow(write_partition, _DOCUMENT_INDEX_SCHEMA).write.parquet(
            f"{folder}/documents"
        )

    file_sizes = (
        _read_document_index(spark, folder)
        .groupBy("file")
        .agg(F.sum("n_tokens").alias("n_ids"))
    )
    file_index = (
        ordered_groups(file_sizes, [], ["file"])
        .measure(ids_through=running_sum("n_ids"))
        .rows
    )
    ids_before = (col("ids_through") - col("n_ids")).alias("ids_before")
    file_index.select("file", "n_ids", ids_before).write.parquet(f"{folder}/files")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document with its ``doc_id``, corpus offset ``start``, ``n_tokens`` and ``ids``.

    ``ids`` contains the document's token ids, including the end id, as little-endian unsigned 32-bit integers.
    """
    doc_index = _read_document_index(spark, folder).join(
        spark.read.schema(_FILE_INDEX_SCHEMA).parquet(f"{folder}/files"), "file"
    )
    with_ranges = doc_index.withColumn("stretch", floor(col("offset") / _READ_AT_ONCE))
    # Repartition explicitly: the index is tiny, so Spark would otherwise run all the large reads in one task.
    grouped = with_ranges.repartition(
        get_shuffle_partitions(spark), "file", "stretch"
    ).groupBy("file", "stretch")
    uri = _resolve_tokens_uri(spark, folder)
    return grouped.applyInArrow(
        lambda documents: _read_document_range(uri, documents), _READ_RESULT_SCHEMA
    )


def _read_document_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_DOCUMENT_INDEX_SCHEMA).parquet(f"{folder}/documents")


def _resolve_tokens_uri(spark: SparkSession, folder: str) -> str:
    """Return the Arrow-compatible URI of the ``tokens/`` folder."""
    scheme, _, path = Location(spark, f"{folder}/tokens").absolute().partition(":")
    return f"{'s3' if scheme == 's3a' else scheme}:{quote(path, safe='/:@')}"


def _encode_batches(
    encoder: TextEncoder, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Tokenize in bounded chunks, yielding document ids, concatenated token ids and per-document token counts."""
    for batch in batches:
        for row_slice, texts in iter_text_chunks(batch["text"], _ENCODED_AT_ONCE):
            token_ids, counts = encoder.encode(texts)
            yield batch["doc_id"][row_slice], np.insert(
                token_ids, np.cumsum(counts), end_id
            ), counts.astype(np.int64) + 1


def _write_partition(
    encoder: WorkerSingleton[TextEncoder],
    end_id: int,
    uri: str,
    layout: PlaneLayout,
    file_ids: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write one partition to token files whose names sort in document order, and yield its index rows."""
    # Spark already runs one task per core, so tokenizer threads would only add CPU and memory overhead.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    filesystem, folder = FileSystem.from_uri(uri)
    encoded_chunks = _encode_batches(encoder.get(), end_id, batches)
    for file_number, first_chunk in enumerate(encoded_chunks):
        file_name = f"{TaskContext.get().partitionId():08d}-{file_number:06d}-{uuid.uuid4().hex}.planes"
        with filesystem.open_output_stream(f"{folder}/{file_name}") as stream:
            writer = PlaneWriter(stream, layout)
            for doc_ids, token_ids, counts in chain([first_chunk], encoded_chunks):
                offsets = writer.n_ids + counts_to_offsets(counts)[:-1]
                writer.write(token_ids)
                columns = [doc_ids, pa.repeat(file_name, len(doc_ids)), offsets, counts]
                yield pa.record_batch(
                    columns, names=["doc_id", "file", "offset", "n_tokens"]
                )
                if writer.n_ids >= file_ids:
                    break
            writer.finish()


def _read_document_range(uri: str, documents: pa.Table) -> pa.Table:
    """Read the token ids of a contiguous range of documents from one file."""
    documents = documents.sort_by("offset")
    offsets = documents["offset"].to_numpy()
    counts = documents["n_tokens"].to_numpy()
    filesystem, folder = FileSystem.from_uri(uri)
    with filesystem.open_input_file(f"{folder}/{documents['file'][0]}") as stream:
        token_ids = PlaneReader(stream).read(offsets[0], offsets[-1] + counts[-1])
    return pa.table(
        {
            "doc_id": documents["doc_id"],
            "start": documents["ids_before"].to_numpy() + offsets,
            "n_tokens": counts,
            "ids": [
                doc_tokens.tobytes()
                for doc_tokens in np.split(token_ids, offsets[1:] - offsets[0])
            ],
        }
    )
