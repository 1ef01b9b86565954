import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from flagfall.llm import queries
from flagfall.llm.quality import (
    drop_low_quality,
    jensen_shannon_distance,
    evaluate_quality,
    build_language_profiles,
)
from tests.llm.corpus import (
    as_multiset,
    make_edge_case_rows,
    generate_text,
    table,
    split_words,
)

SCHEMA = "doc_id long, text string, lang string"
BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)
CLEAN_ROWS = [(100 + i, generate_text(i, 300), "en") for i in range(20)]


def compute_base_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[pos : pos + 8]) for pos in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            pos + i
            for pos, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for i in range(8)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    word_chars = sum(map(len, words))
    return (
        doc_id,
        len(words),
        word_chars,
        n_symbols,
        len(lines) - len({*lines}),
        n_repeat_words,
        base_failed,
    )


@pytest.fixture(scope="module")
def profiles(spark):
    return build_language_profiles(table(spark, CLEAN_ROWS, SCHEMA))


def test_base_metrics_match_brute_force_on_edge_cases(spark):
    passage = " ".join(f"w{i}" for i in range(15))
    rows = make_edge_case_rows() + [
        (20, "a b\n \na b\n \na b \r\na b\n<#> 5% | $"),
        (21, "la " * 8),
        (22, "la " * 9),
        (23, f"{passage} {generate_text(1, 70)} {passage}"),
        (24, f"{passage} {generate_text(1, 69)} {passage}"),
        (25, generate_text(2, 19)),
        (26, generate_text(2, 20)),
    ]
    docs = table(spark, [(*row, None) for row in rows], SCHEMA)
    results = evaluate_quality(
        docs.withColumns({"words": F.lit("mine"), "KEPT": F.lit("x")})
    ).collect()
    assert as_multiset(
        [row[name] for name in BASE_COLUMNS] for row in results
    ) == as_multiset(compute_base_metrics(*row) for row in rows)
    assert not any(row.kept and row.base_failed for row in results)
    assert {row.words for row in results} == {"mine"}


def test_jensen_shannon_distance_of_known_histograms(spark):
    pairs = [([1, 3], [2, 6]), ([5, 0], [0, 1]), ([1, 0], [1, 1])]
    histograms = table(spark, pairs, "a array<long>, b array<long>", 1)
    actual = histograms.select(
        jensen_shannon_distance(F.col("a"), F.col("b"))
    ).collect()
    assert [row[0] for row in actual] == pytest.approx(
        [0, 1, math.sqrt(1.5 - 0.75 * math.log2(3))]
    )


def test_drops_documents_that_deviate_from_language_profile(spark, profiles):
    words = generate_text("junk", 300).split()
    rows = [
        (1, " ".join(f"{word.upper()}!!" for word in words), "en"),
        (2, " ".join(f"{word}###" for word in words), "en"),
        (3, " ".join(word for word in words if len(word) > 4), "en"),
        (4, " ".join(word for word in words if len(word) > 4), "no profile"),
        (5, " ".join([word for word in words if len(word) > 4][:30]), "en"),
        (6, generate_text("held out", 60), "en"),
    ]
    filtered = drop_low_quality(table(spark, rows + CLEAN_ROWS, SCHEMA), profiles)
    assert as_multiset(filtered.collect()) == as_multiset(rows[3:] + CLEAN_ROWS)


def test_language_profiles_ignore_duplicate_documents(spark, profiles):
    profiles_from_duplicates = build_language_profiles(
        table(spark, CLEAN_ROWS + CLEAN_ROWS[:1] * 50, SCHEMA)
    )
    assert profiles_from_duplicates.collect() == profiles.collect()
    profile = profiles.first()
    counts = Counter(word for _, text, _ in CLEAN_ROWS for word in text.split())
    assert profile.word_counts[:-1] == [counts[word] for word in profile.common_words]
    assert sum(profile.word_counts) == profile.profile_words == counts.total()
    assert sum(profile.class_counts) == sum(len(text) + 1 for _, text, _ in CLEAN_ROWS)


def test_handles_empty_input(spark):
    assert evaluate_quality(table(spark, [], SCHEMA)).collect() == []


def test_query_matches_brute_force_and_labels(spark, medium_dir):
    results = queries.quality_results(spark, medium_dir)
    assert "Python" not in results._jdf.queryExecution().executedPlan().toString()
    rows = results.collect()
    texts = (
        queries.read_table(spark, medium_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert as_multiset(
        [row[name] for name in BASE_COLUMNS] for row in rows
    ) == as_multiset(compute_base_metrics(*row) for row in texts)
    labels = {
        r.doc_id: r.quality
        for r in queries.read_table(spark, medium_dir, "labels").collect()
    }
    good_kept = [
        row.kept for row in rows if labels.get(row.doc_id) == 1 and not row.base_failed
    ]
    bad_kept = [row.kept for row in rows if labels.get(row.doc_id) == 0]
    assert sum(good_kept) >= 0.99 * len(good_kept) and sum(bad_kept) <= 0.1 * len(
        bad_kept
    )
