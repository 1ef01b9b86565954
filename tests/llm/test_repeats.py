"""Test word-level and byte-level substring deduplication against brute-force references."""

import hashlib
import os
import random
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from flagfall.llm import passages, queries
from flagfall.llm.fm_index import FMIndex
from flagfall.llm.smaller_values import next_smaller, previous_smaller
from flagfall.llm.substring_dedup import WordSearch, remove_repeated_passages
from flagfall.llm.suffix_dedup import (
    ByteSearch,
    longest_previous_factors,
    remove_repeated_bytes,
)
from tests.llm.corpus import (
    as_multiset,
    make_edge_case_rows,
    generate_text,
    query_duckdb,
    table,
    split_words,
)

short_lists = st.lists(st.integers(0, 2), min_size=1, max_size=12)
doc_symbol_lists = st.lists(
    st.tuples(st.integers(0, 3), short_lists), min_size=1, max_size=6
)


def utf8(text):
    return (text or "").encode()


def brute_force_deduplicate(rows, tokenize, window):
    """Yield (doc_id, symbol count, removed ranges, retained symbols) for each row."""
    sequences = [(doc_id, tokenize(text)) for doc_id, text in rows]
    min_doc_ids = {}
    for doc_id, symbols in sorted(
        (row for row in sequences if row[0] is not None), reverse=True
    ):
        min_doc_ids |= {
            symbols[pos : pos + window]: doc_id
            for pos in range(len(symbols) - window + 1)
        }
    for doc_id, symbols in sequences:
        removed = [False] * len(symbols)
        for pos in range(len(symbols) - window + 1):
            if doc_id is not None and min_doc_ids[symbols[pos : pos + window]] < doc_id:
                removed[pos : pos + window] = [True] * window
        runs = [
            [*run]
            for is_removed, run in groupby(range(len(removed)), removed.__getitem__)
            if is_removed
        ]
        retained = [
            symbol for symbol, is_removed in zip(symbols, removed) if not is_removed
        ]
        yield doc_id, len(symbols), [(run[0], run[-1] + 1) for run in runs], retained


def word_tuple(text):
    return tuple(split_words(text))


def assert_word_dedup_matches(spark, rows, config):
    actual = remove_repeated_passages(table(spark, rows), config).collect()
    assert as_multiset(
        (
            row.doc_id,
            row.n_words,
            [*map(tuple, row.removed)],
            split_words(row.kept_text),
        )
        for row in actual
    ) == as_multiset(brute_force_deduplicate(rows, word_tuple, config.window))


def assert_byte_dedup_matches(spark, rows, config):
    actual = remove_repeated_bytes(table(spark, rows), config).collect()
    assert as_multiset(
        (row.doc_id, row.n_bytes, [*map(tuple, row.removed)], list(row.kept_bytes))
        for row in actual
    ) == as_multiset(brute_force_deduplicate(rows, utf8, config.window))


def make_overlapping_documents():
    """Build documents with random IDs and overlapping passages; a third are exact duplicates."""
    rng = random.Random(1)
    source = generate_text("source", 600).split()

    def sample_passage():
        start = rng.randrange(len(source))
        return " ".join(source[start : start + rng.randint(1, 90)])

    texts = [
        f"{sample_passage()} {generate_text(i, 20)}\n{sample_passage()}"
        for i in range(60)
    ]
    texts += [generate_text("flood", 80)] * 30 + [
        "ab " * 400,
        "ab " * 70,
        "x" * 999,
        "x" * 50,
    ]
    return list(zip(rng.sample(range(1000), len(texts)), texts))


@given(st.lists(st.integers(0, 6), min_size=1, max_size=70))
def test_nearest_smaller_values(keys):
    indices = range(len(keys))
    expected_previous = [
        max((j for j in range(i) if keys[j] < keys[i]), default=-1) for i in indices
    ]
    expected_next = [
        min((j for j in indices[i:] if keys[j] < keys[i]), default=len(keys))
        for i in indices
    ]
    assert previous_smaller(np.array(keys)).tolist() == expected_previous
    assert next_smaller(np.array(keys)).tolist() == expected_next


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.sampled_from(b"\0a\xff"), st.integers(0, 3)),
        min_size=4,
        max_size=40,
    )
)
def test_longest_previous_factors(byte_doc_pairs):
    data = bytes(byte for byte, _ in byte_doc_pairs)
    doc_ids = [doc_id for _, doc_id in byte_doc_pairs[:-3]]
    ngrams = [data[pos : pos + 4] for pos in range(len(doc_ids))]
    expected = [
        max(
            [
                0,
                *(
                    len(os.path.commonprefix([a, b]))
                    for b, b_id in zip(ngrams, doc_ids)
                    if b_id < a_id
                ),
            ]
        )
        for a, a_id in zip(ngrams, doc_ids)
    ]
    actual = longest_previous_factors(
        np.frombuffer(data, np.uint8), np.arange(len(ngrams)), np.array(doc_ids), 4
    )
    assert actual.tolist() == expected


@settings(deadline=None)
@given(doc_symbol_lists, doc_symbol_lists)
def test_matching_statistics(texts, patterns):
    def flatten(docs):
        doc_ids, sequences = zip(*docs)
        return (
            np.concatenate(sequences),
            np.array([*map(len, sequences)]),
            np.array(doc_ids),
        )

    def get_match_length(doc_id, suffix):
        earlier_texts = [bytes(text) for other_id, text in texts if other_id < doc_id]
        return sum(
            any(bytes(suffix[: n + 1]) in text for text in earlier_texts)
            for n in range(len(suffix))
        )

    actual = FMIndex(*flatten(texts), alphabet=3, n_owners=4).matching_statistics(
        *flatten(patterns)
    )
    assert actual.tolist() == [
        get_match_length(doc_id, p[pos:])
        for doc_id, p in patterns
        for pos in range(len(p))
    ]


def test_word_dedup_handles_edge_cases(spark):
    assert_word_dedup_matches(spark, make_edge_case_rows(), WordSearch())


def test_byte_dedup_handles_edge_cases(spark):
    assert_byte_dedup_matches(spark, make_edge_case_rows(), ByteSearch())


def test_word_dedup_across_blocks_and_shards_with_skewed_anchors(spark, monkeypatch):
    monkeypatch.setattr(passages, "_BUCKET_ANCHORS", 100)
    assert_word_dedup_matches(
        spark,
        make_overlapping_documents(),
        WordSearch(shard_windows=500, block_bytes=4000),
    )


def test_byte_dedup_across_blocks_and_shards_with_skewed_anchors(spark, monkeypatch):
    monkeypatch.setattr(passages, "_BUCKET_ANCHORS", 500)
    assert_byte_dedup_matches(
        spark,
        make_overlapping_documents(),
        ByteSearch(shard_windows=500, block_bytes=4000),
    )


def test_word_dedup_requires_50_shared_words_and_preserves_whitespace(spark):
    shared_words = [f"w{i}" for i in range(50)]
    texts = [
        " ".join(shared_words),
        f"A\n\nB {' '.join(shared_words)} C\tD",
        "\n".join(shared_words[1:] + ["E"]),
    ]
    rows = list(enumerate(texts))
    docs = table(spark, rows).withColumns(
        dict.fromkeys(["removed", "row", "kept"], F.lit("mine"))
    )
    actual = remove_repeated_passages(docs).orderBy("doc_id").collect()
    assert [row.kept_text for row in actual] == [rows[0][1], "A\n\nB C\tD", rows[2][1]]
    assert (actual[1].row, actual[1].kept, tuple(actual[1].removed[0])) == (
        "mine",
        "mine",
        (2, 52),
    )


def test_byte_dedup_can_split_characters_and_overwrites_conflicting_columns(spark):
    prefix = generate_text("common", 30).encode("ascii", "ignore").decode()[:49]
    docs = table(spark, [(1, f"{prefix}é"), (2, f"{prefix}è"), (3, f"{prefix}!")])
    actual = remove_repeated_bytes(docs.withColumn("N_Bytes", F.lit("mine"))).orderBy(
        "doc_id"
    )
    assert actual.columns == ["doc_id", "text", "n_bytes", "removed", "kept_bytes"]
    assert [len(row.kept_bytes) for row in actual.collect()] == [51, 1, 50]


@pytest.mark.parametrize("operator", [remove_repeated_bytes, remove_repeated_passages])
def test_handles_empty_input(spark, operator):
    assert operator(table(spark, [])).collect() == []


def test_queries_match_brute_force(spark, small_dir):
    rows = (
        queries.read_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )

    def sha256(content):
        return hashlib.sha256(content).hexdigest()

    word_results = as_multiset(queries.repeated_passages(spark, small_dir).collect())
    assert word_results == query_duckdb(
        queries.REPEATED_PASSAGES_SQL, small_dir, "documents"
    )
    assert word_results == as_multiset(
        (doc_id, size, size - len(retained), sha256(" ".join(retained).encode()))
        for doc_id, size, _, retained in brute_force_deduplicate(rows, word_tuple, 50)
    )
    assert as_multiset(
        queries.repeated_bytes(spark, small_dir).collect()
    ) == as_multiset(
        (doc_id, size, size - len(retained), len(spans), sha256(bytes(retained)))
        for doc_id, size, spans, retained in brute_force_deduplicate(rows, utf8, 50)
    )
