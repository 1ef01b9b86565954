import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from flagfall.llm import queries, varint
from flagfall.llm.token_files import read_token_files, write_token_files
from flagfall.llm.tokenizing import BlockTokenizer, get_tokenizer_path
from tests.llm.corpus import as_multiset, make_edge_case_rows, table

FRAGMENTS = [*"ab sZ9'.,!\"\n\r\t)é東  ", "  ", "'s", "'ll", "<|endoftext|>"]


@pytest.fixture(scope="module")
def path():
    return get_tokenizer_path(queries.BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def by_words(library):
    return BlockTokenizer(library.to_str())


def encode_token_ids(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


def test_varint_encodes_known_values():
    control, data = varint.encode(np.array([1, 256, 65536, 2**24, 255]))
    assert control.tolist() == [0b11_10_01_00, 0]
    assert data.tolist() == [1, 0, 1, 0, 0, 1, 0, 0, 0, 1, 255]


@given(st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 300)))
def test_varint_round_trips(values):
    assert (
        varint.decode(*varint.encode(np.array(values)), len(values)).tolist() == values
    )


@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), max_size=4
    )
)
def test_per_word_encoding_matches_full_text_encoding(library, by_words, texts):
    actual = by_words.encode(pa.array(texts, pa.string())).to_pylist()
    assert actual == [encode_token_ids(library, text) for text in texts]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    tokenizer = Tokenizer.from_file(get_tokenizer_path("word_bpe_49k.json"))
    text = "It's  a Cab, isn't it?"
    encoded = BlockTokenizer(tokenizer.to_str()).encode(pa.array([text]))
    assert encoded.to_pylist() == [encode_token_ids(tokenizer, text)]


def test_edge_cases_round_trip_in_order(spark, configure, tmp_path, path, library):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    docs = table(spark, make_edge_case_rows()).withColumns(
        {"start": F.lit("x"), "key": F.lit("y")}
    )
    write_token_files(docs, f"{tmp_path}/token files", path, end_id=70_000)
    actual = (
        read_token_files(spark, f"{tmp_path}/token files").orderBy("start").collect()
    )
    expected = [
        (doc_id, [*encode_token_ids(library, text), 70_000])
        for doc_id, text in make_edge_case_rows()
    ]
    decoded = [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in actual]
    assert as_multiset(decoded) == as_multiset(expected)
    assert [row.doc_id for row in actual] == [
        -5,
        1,
        2,
        3,
        4,
        4,
        4,
        6,
        7,
        2**62,
        None,
        None,
    ]
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual),
    ][:-1]

    files = sorted((tmp_path / "token files").glob("*.tokens"))
    counts = Counter(token for _, ids in expected for token in ids)
    ranked_tokens = np.frombuffer(
        files[0].read_bytes(), "<u4", len(counts), offset=12
    ).tolist()
    assert len(files) > 1 and ranked_tokens == sorted(
        counts, key=lambda token: (-counts[token], token)
    )

    # Flip one bit to simulate file corruption.
    content = files[0].read_bytes()
    files[0].write_bytes(content[:-1] + bytes([content[-1] ^ 1]))
    with pytest.raises(Exception, match="is damaged"):
        read_token_files(spark, f"{tmp_path}/token files").collect()


def test_handles_empty_input(spark, tmp_path, path):
    write_token_files(table(spark, []), f"{tmp_path}/tokens", path, end_id=2)
    assert read_token_files(spark, f"{tmp_path}/tokens").collect() == []


def test_query_matches_reference_tokenizer(spark, small_dir, library):
    docs = queries.read_table(spark, small_dir, "documents").orderBy("doc_id").collect()
    encoded = [
        np.array([*encode_token_ids(library, doc.text), 2], "<u4") for doc in docs
    ]
    offsets = accumulate(map(len, encoded), initial=0)
    assert as_multiset(
        queries.token_file_index(spark, small_dir).collect()
    ) == as_multiset(
        (doc.doc_id, offset, len(ids), zlib.crc32(ids))
        for doc, offset, ids in zip(docs, offsets, encoded)
    )
