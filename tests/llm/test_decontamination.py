from itertools import combinations

import pytest
import regex
from pyspark.sql import functions as F

from flagfall.errors import InputError
from flagfall.llm import queries
from flagfall.llm.decontamination import (
    SpacedSeeds,
    drop_contaminated,
    mark_contamination,
)
from tests.llm.corpus import as_multiset, make_edge_case_rows, generate_text, table

ITEM_SCHEMA = "item_id long, text string"
QUESTION = [f"q{i}" for i in range(30)]


def tokenize(text):
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())


def brute_force_overlaps(text, items):
    """Yield overlaps by checking every alignment of the text with every benchmark item."""
    positions_by_token = {}
    for position, token in enumerate(tokenize(text)):
        positions_by_token.setdefault(token, []).append(position)
    for item_id, item_tokens in sorted(
        (item_id, tokenize(item_text)) for item_id, item_text in items
    ):
        min_matches = min(11, len(item_tokens))
        diagonals = {}
        matched_positions = set()
        for offset, token in enumerate(item_tokens if len(item_tokens) >= 8 else []):
            for position in positions_by_token.get(token, []):
                diagonals.setdefault(position - offset, []).append(position)
        for positions in diagonals.values():
            for start in range(len(positions) - min_matches + 1):
                if positions[start + min_matches - 1] - positions[start] < 13:
                    matched_positions.update(positions[start : start + min_matches])
        if matched_positions:
            yield item_id, min(matched_positions), max(matched_positions), len(
                matched_positions
            )


def assert_matches_brute_force(actual, rows, items):
    expected = [
        (doc_id, list(brute_force_overlaps(text, items))) for doc_id, text in rows
    ]
    assert as_multiset(
        (r.doc_id, r.contaminated, [*map(tuple, r.overlaps)]) for r in actual
    ) == as_multiset(
        (doc_id, bool(overlaps), overlaps) for doc_id, overlaps in expected
    )


def test_detects_overlap_with_two_substitutions_but_not_three(spark):
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    rows = [
        (
            doc_id,
            " ".join("other" if i in positions else QUESTION[i + 5] for i in range(13)),
        )
        for doc_id, positions in enumerate(substitutions)
    ]
    items = [(1, " ".join(QUESTION))]
    actual = mark_contamination(
        table(spark, rows), table(spark, items, ITEM_SCHEMA)
    ).collect()
    assert_matches_brute_force(actual, rows, items)
    assert sorted(row.doc_id for row in actual if row.contaminated) == list(range(78))


def test_handles_edge_case_documents_and_benchmark_items(spark):
    short_text = "one two three four five six seven eight nine"
    items = [
        (1, " ".join(QUESTION)),
        (2, None),
        (3, ""),
        (4, short_text),
        (5, "of the"),
    ]
    items += [(6, generate_text("shared", 30))]
    rows = make_edge_case_rows() + [
        (
            20,
            f"{generate_text(1, 9)} {',  '.join(QUESTION).upper()}!\n{generate_text(2, 9)}",
        ),
        (21, short_text),
        (22, short_text.replace("nine", "ten")),
        (23, " ".join(QUESTION[:10])),
        (24, " ".join(QUESTION[-11:])),
    ]
    docs_df = table(spark, rows).withColumns(
        {"overlaps": F.lit(0), "seed": F.lit("mine")}
    )
    actual = mark_contamination(
        docs_df, table(spark, items + items, ITEM_SCHEMA)
    ).collect()
    assert_matches_brute_force(actual, rows, items)
    assert {row.seed for row in actual} == {"mine"}


def test_drops_only_contaminated_rows_when_ids_are_duplicated(spark):
    rows = [
        (1, " ".join(QUESTION)),
        (1, "clean"),
        (None, " ".join(QUESTION)),
        (None, None),
    ]
    clean_df = drop_contaminated(
        table(spark, rows), table(spark, [(None, " ".join(QUESTION))], ITEM_SCHEMA)
    )
    assert as_multiset(clean_df.collect()) == as_multiset([(1, "clean"), (None, None)])


def test_handles_empty_inputs(spark):
    rows = [(1, " ".join(QUESTION))]
    assert (
        drop_contaminated(table(spark, []), table(spark, rows, ITEM_SCHEMA)).count()
        == 0
    )
    assert (
        drop_contaminated(table(spark, rows), table(spark, [], ITEM_SCHEMA)).count()
        == 1
    )


def test_rejects_masks_that_can_miss_overlaps():
    with pytest.raises(InputError, match="miss a window"):
        SpacedSeeds(masks=("11111111",))


def test_query_matches_brute_force(spark, small_dir):
    rows = (
        queries.read_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    actual = queries.benchmark_overlaps(spark, small_dir).collect()
    assert_matches_brute_force(
        actual, rows, queries.read_table(spark, small_dir, "benchmark").collect()
    )
    assert any(row.contaminated for row in actual)
