import io
import os
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from orderloom.llm import encoding, token_files
from orderloom.llm.encoding import TextEncoder, WordEncoder
from orderloom.llm.planes import PlaneLayout, PlaneReader, PlaneWriter
from orderloom.llm.queries import token_ids
from orderloom.llm.token_files import read_token_files, write_token_files
from tests.llm.support import (
    make_documents_df,
    edge_case_documents,
    generate_text,
    sample_documents,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(name, texts, end_id):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [
        np.array([*encoded.ids, end_id], dtype="<u4").tobytes() for encoded in encodings
    ]


def serialize_token_ids(ids, layout):
    stream = io.BytesIO()
    writer = PlaneWriter(stream, layout)
    for batch in np.array_split(np.array(ids, dtype=np.uint32), 3):
        writer.write(batch)
    writer.finish()
    return stream


@pytest.fixture(scope="module")
def encoders():
    tokenizer_json = Path(tokenizer_file(WORD_BPE)).read_text(encoding="utf-8")
    return TextEncoder(tokenizer_json), WordEncoder(tokenizer_json)


@settings(deadline=None)
@given(
    st.data(),
    st.builds(
        PlaneLayout, st.integers(1, 20), st.integers(1, 32), st.sampled_from([1, 8])
    ),
)
def test_any_token_range_round_trips(data, layout):
    ids = data.draw(st.lists(st.integers(0, 2**layout.id_bits - 1), max_size=70))
    start, end = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    reader = PlaneReader(serialize_token_ids(ids, layout))
    assert (reader.layout, reader.read(0, len(ids)).tolist()) == (layout, ids)
    assert reader.read(start, end).tolist() == ids[start:end]


def test_corruption_is_detected_and_other_chunks_stay_readable():
    serialized = bytearray(
        serialize_token_ids(range(200), PlaneLayout(100, 16)).getvalue()
    )
    # Flip one bit to simulate corruption.
    serialized[20] ^= 1
    reader = PlaneReader(io.BytesIO(serialized))
    assert reader.read(100, 200).tolist() == list(range(100, 200))
    with pytest.raises(zstandard.ZstdError):
        reader.read(0, 1)
    with pytest.raises(ValueError, match="not a complete"):
        PlaneReader(io.BytesIO(serialized[:-1]))
    with pytest.raises(ValueError, match="does not fit"):
        serialize_token_ids([256], PlaneLayout(id_bits=8))


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.none() | st.text() | st.text("aΣİ'st1. \n\x0b\x1c\x85 ́<|>"),
        min_size=1,
        max_size=4,
    )
)
def test_word_encoder_matches_text_encoder(encoders, texts):
    expected, actual = (
        encoder.encode(pa.array([*texts, "a<|endoftext|>b"], pa.string()))
        for encoder in encoders
    )
    assert [part.tolist() for part in actual] == [part.tolist() for part in expected]


def test_word_cache_eviction_does_not_change_token_ids(encoders, monkeypatch):
    monkeypatch.setattr(encoding, "REMEMBERED_WORDS", 64)
    monkeypatch.setattr(encoding, "REMEMBERED_IDS", 700)
    for seed in range(9):
        expected, actual = (
            encoder.encode(pa.array([generate_text(300, seed, vocabulary=200)]))[0]
            for encoder in encoders
        )
        assert actual.tolist() == expected.tolist()


@pytest.mark.parametrize(
    ("name", "plane_bits", "end_id"), [(WORD_BPE, 8, 1), (BYTE_BPE, 1, 70_000)]
)
def test_edge_case_rows_round_trip_across_multiple_files(
    spark, tmp_path, monkeypatch, name, plane_bits, end_id
):
    monkeypatch.setattr(token_files, "_ENCODED_AT_ONCE", 2000)
    monkeypatch.setattr(token_files, "_READ_AT_ONCE", 700)
    rows = [
        *edge_case_documents(),
        *((50 - seed, generate_text(seed, seed)) for seed in range(100)),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows), "origin"
    ).repartition(3)
    output_dir = tmp_path / "some tokens"
    options = {
        "word_by_word": name == WORD_BPE,
        "plane_bits": plane_bits,
        "chunk_ids": 500,
        "file_ids": 2000,
    }
    write_token_files(docs_df, str(output_dir), tokenizer_file(name), end_id, **options)
    assert len(list(output_dir.glob("tokens/*"))) > 3
    # Simulate a partial file left behind by a lost executor.
    (output_dir / "tokens/00000000-000000-lost.planes").write_bytes(b"half")

    stored_rows = collect_rows(
        read_token_files(spark, str(output_dir)).orderBy("start")
    )
    doc_ids, starts, counts, ids = zip(*stored_rows, strict=True)
    expected = reference_token_ids(name, [text for _, text in rows], end_id)
    assert_same_rows(zip(doc_ids, ids), zip([doc_id for doc_id, _ in rows], expected))
    assert list(doc_ids) == sorted(doc_ids, key=lambda doc_id: (doc_id is None, doc_id))
    assert list(starts) == [0, *accumulate(counts[:-1])] and list(counts) == [
        len(id_bytes) // 4 for id_bytes in ids
    ]


def test_token_ids_query_matches_reference_tokenizer(spark, data_root):
    doc_ids, texts = zip(*sorted(sample_documents(data_root)), strict=True)
    ids = reference_token_ids(WORD_BPE, texts, 1)
    counts = [len(id_bytes) // 4 for id_bytes in ids]
    expected = zip(doc_ids, [0, *accumulate(counts)], counts, map(zlib.crc32, ids))
    assert_same_rows(
        collect_rows(token_ids(spark, str(data_root / "sf0.01"))), expected
    )


def test_write_accepts_empty_input_and_rejects_existing_output_or_incompatible_tokenizer(
    spark, tmp_path
):
    empty_df = make_documents_df(spark, [])
    write_token_files(empty_df, str(tmp_path), tokenizer_file(WORD_BPE), 1)
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(empty_df, str(tmp_path), tokenizer_file(WORD_BPE), 1)
    with pytest.raises(ValueError, match="white space"):
        write_token_files(
            empty_df,
            str(tmp_path / "new"),
            tokenizer_file(BYTE_BPE),
            1,
            word_by_word=True,
        )
