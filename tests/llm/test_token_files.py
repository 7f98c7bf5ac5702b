from __future__ import annotations

import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tallyhouse.llm import queries, stream_vbyte
from tallyhouse.llm.text_encoder import TextEncoder
from tallyhouse.llm.token_files import read_token_files, write_token_files
from tallyhouse.llm.vocabularies import BYTE_BPE_FILE, WORD_BPE_FILE, vocabulary_path
from tests.llm.texts import EDGE_CASE_TEXTS, generate_text, load_sample_texts
from tests.support import assert_same_rows


def expected_rows(
    rows: list[tuple], name: str = WORD_BPE_FILE, end_id: int = 2
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(vocabulary_path(name))
    start = 0
    results = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        results.append((doc_id, start, ids))
        start += len(ids)
    return results


def read_in_order(spark, path: str) -> list[tuple]:
    rows = read_token_files(spark, path).orderBy("start").collect()
    return [
        (doc_id, start, np.frombuffer(ids, "<u4").tolist())
        for doc_id, start, ids in rows
    ]


@pytest.fixture(scope="module")
def encoder() -> TextEncoder:
    return TextEncoder(Path(vocabulary_path(WORD_BPE_FILE)).read_bytes(), "H")


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(vocabulary_path(WORD_BPE_FILE))


@settings(max_examples=500, deadline=None)
@given(texts=st.lists(st.text() | st.text("asJÉßµª'.,#1 \n\x1c\xa0\u030c"), min_size=1))
def test_per_word_encoding_matches_reference_tokenizer(encoder, library, texts):
    actual = [
        np.frombuffer(ids, "H").tolist() for ids in encoder.encode(pa.array(texts))
    ]
    assert actual == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_control_bytes_encode_value_lengths():
    control, data = stream_vbyte.encode(np.array([1, 0x0302, 0x060504, 0x0A090807, 0]))
    assert (control, data) == (bytes([0b11_10_01_00, 0]), bytes([*range(1, 11), 0]))


@given(
    st.lists(
        st.integers(0, 2**32 - 1) | st.sampled_from([255, 256, 65535, 65536, 2**24])
    )
)
def test_stream_vbyte_round_trip(numbers):
    encoded = stream_vbyte.encode(np.array(numbers, np.uint32))
    assert stream_vbyte.decode(*encoded, len(numbers)).tolist() == numbers


@pytest.mark.parametrize(
    ("name", "end_id"), [(WORD_BPE_FILE, 2), (BYTE_BPE_FILE, 70_000)]
)
def test_edge_case_rows_round_trip_in_order(spark, documents, tmp_path, name, end_id):
    rows = [
        (None, "no id"),
        (-(2**63), "least"),
        *[(-1, "twice")] * 2,
        *enumerate(EDGE_CASE_TEXTS),
    ]
    write_token_files(
        documents(rows[::-1]), f"{tmp_path}/out", vocabulary_path(name), end_id
    )
    assert read_in_order(spark, f"{tmp_path}/out") == expected_rows(rows, name, end_id)


def test_token_ids_are_ranked_by_frequency_and_files_roll_over(
    spark, documents, tmp_path
):
    rows = [(n, generate_text(2, n % 50)) for n in range(60_000)]
    path = f"{tmp_path}/out"
    tokenizer_path = vocabulary_path(WORD_BPE_FILE)
    manifest = write_token_files(
        documents(rows), path, tokenizer_path, 2, file_bytes=1000
    )
    expected = expected_rows(rows)
    counts = Counter(token for _, _, ids in expected for token in ids)
    assert manifest["id_of_rank"] == sorted(
        counts, key=lambda token: (-counts[token], token)
    )
    assert manifest["n_tokens"] == counts.total() and len(manifest["files"]) >= 15
    assert read_in_order(spark, path) == expected


def test_empty_input_writes_no_token_files(spark, documents, tmp_path):
    manifest = write_token_files(
        documents([]), f"{tmp_path}/out", vocabulary_path(WORD_BPE_FILE), 2
    )
    assert (
        manifest["files"] == [] and read_token_files(spark, f"{tmp_path}/out").isEmpty()
    )


def test_corrupt_block_is_detected(spark, documents, tmp_path):
    write_token_files(
        documents(["some words"]), f"{tmp_path}/out", vocabulary_path(WORD_BPE_FILE), 2
    )
    (tmp_path / "copy").mkdir()
    for file in (tmp_path / "out").glob("[!.]*"):
        content = bytearray(file.read_bytes())
        # Flip one bit in each .bin file to simulate corruption.
        content[20] ^= file.suffix == ".bin"
        (tmp_path / "copy" / file.name).write_bytes(content)
    with pytest.raises(PythonException, match="damaged"):
        read_token_files(spark, f"{tmp_path}/copy").collect()


def test_query_matches_reference_tokenizer(spark, data_dir):
    expected = [
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for doc_id, start, ids in expected_rows(
            sorted(load_sample_texts(data_dir).items())
        )
    ]
    assert_same_rows(queries.token_files(spark, data_dir), expected)
