import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from flagfall.llm import queries
from flagfall.llm.piece_lattice import SCORE_UNIT, PieceModel
from flagfall.llm.pieces import (
    decode_pieces,
    encode_block,
    encode_pieces,
    segmentations,
)
from flagfall.llm.tokenizing import get_tokenizer_path
from tests.llm.corpus import make_edge_case_rows, table

FRAGMENTS = [
    "the",
    "ing",
    "cab",
    "a",
    "aa",
    " ",
    "  ",
    ".",
    "\n",
    "é",
    "東",
    "🛺",
    "7",
    "ла",
]


@pytest.fixture(scope="module")
def path():
    return get_tokenizer_path(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def model(path):
    return PieceModel(Path(path).read_bytes())


@pytest.fixture(scope="module")
def library(path):
    return SentencePieceProcessor(model_file=path)


@pytest.fixture(scope="module")
def unigram(path, model):
    """Build a unigram model with the same vocabulary and log-probability scores.

    Return it as both a PieceModel and a reference SentencePieceProcessor.
    """
    model_bytes = bytearray(Path(path).read_bytes())
    offset = 0
    for score in model.scores:
        # Protobuf entry layout: tag, length, piece (with its own tag and length), tagged score.
        struct.pack_into(
            "<f", model_bytes, offset + 5 + model_bytes[offset + 3], score * SCORE_UNIT
        )
        offset += 2 + model_bytes[offset + 1]
    unigram_type_field = b"\x12\x02\x18\x01"
    serialized = bytes(model_bytes) + unigram_type_field
    return PieceModel(serialized), SentencePieceProcessor(model_proto=serialized)


def best_scores(processor, model, text, n_best):
    """Return the n-best scores over the full lattice, keeping the top `n_best` at each position."""
    text, top_scores = processor.normalize(text), [[0]]
    for end in range(1, len(text) + 1):
        edges = [
            (start, processor.piece_to_id(text[start:end])) for start in range(end)
        ]
        scored_edges = [
            (start, model.scores[i]) for start, i in edges if i != processor.unk_id()
        ]
        fallback_score = sum(
            model.scores[model.byte_ids[byte]] for byte in text[end - 1].encode()
        )
        totals = [
            s + edge_score
            for start, edge_score in scored_edges or [(end - 1, fallback_score)]
            for s in top_scores[start]
        ]
        top_scores.append(sorted(totals, reverse=True)[:n_best])
    return [score * SCORE_UNIT for score in top_scores[-1]]


def apply_edits(ids, edits):
    for edit in reversed(edits):
        ids = ids[: edit["start"]] + edit["ids"] + ids[edit["end"] :]
    return ids


@settings(deadline=None, max_examples=150)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), min_size=1
    ),
    n_best=st.integers(1, 9),
)
def test_n_best_matches_full_lattice_search(library, model, texts, n_best):
    ids, scores, alternatives, round_trips = encode_block(
        model, pa.array(texts), n_best
    )
    assert all(round_trips.to_pylist())
    for text, best_ids, score, text_alternatives in zip(
        texts, ids.to_pylist(), scores, alternatives
    ):
        paths = [
            best_ids,
            *(apply_edits(best_ids, alt["edits"]) for alt in text_alternatives),
        ]
        actual_scores = [score, *(alt["score"] for alt in text_alternatives)]
        assert actual_scores == best_scores(library, model, text, n_best)
        assert actual_scores == [
            model.scores[path].sum() * SCORE_UNIT for path in paths
        ]
        assert len({*map(tuple, paths)}) == len(paths)
        assert {library.decode(path) for path in paths} == {text}


@settings(deadline=None, max_examples=150)
@given(
    text=st.lists(st.sampled_from(FRAGMENTS), min_size=1, max_size=12).map("".join),
    n_best=st.integers(2, 9),
)
def test_unigram_n_best_matches_sentencepiece(unigram, text, n_best):
    model, processor = unigram
    ids, _, (alternatives,), _ = encode_block(model, pa.array([text]), n_best)
    (best_ids,) = ids.to_pylist()
    paths = [best_ids, *(apply_edits(best_ids, alt["edits"]) for alt in alternatives)]

    def score_paths(candidate_paths):
        return [sum(map(processor.get_score, path)) for path in candidate_paths]

    expected = score_paths(processor.nbest_encode_as_ids(text, n_best))
    assert score_paths(paths) == pytest.approx(expected, abs=1e-3)


def test_encodes_long_input_with_tied_scores(library, model):
    ids, _, alternatives, _ = encode_block(model, pa.array(["a" * 5001]), 4)
    paths = [apply_edits(ids[0].as_py(), alt["edits"]) for alt in alternatives[0]]
    assert [library.decode(path) for path in paths] == ["a" * 5001] * 3


def test_all_segmentations_of_edge_case_rows_round_trip(spark, path):
    docs_df = table(spark, make_edge_case_rows()).withColumn("IDS", F.lit("replaced"))
    encoded_df = encode_pieces(docs_df, path, n_best=3)
    segmentations_df = encoded_df.select(
        F.col("text").alias("original"),
        "round_trip",
        F.explode(segmentations()).alias("ids"),
    )
    decoded = decode_pieces(segmentations_df, path).collect()
    assert all(row.text == (row.original or "") and row.round_trip for row in decoded)
    # The blank text has only two segmentations: its first two spaces are one piece or two.
    assert len(decoded) == sum(
        3 - text.isspace() if text else 1 for _, text in make_edge_case_rows()
    )


def test_decodes_null_special_and_out_of_range_ids(spark, path, library):
    valid_ids = library.encode("a cab")
    rows = [
        (None,),
        ([],),
        ([1, *valid_ids, 2],),
        ([*valid_ids, None, 10**6, -1],),
        ([258],),
    ]
    decoded = decode_pieces(table(spark, rows, "ids array<long>", 1), path).collect()
    text_with_unknowns = library.decode([*valid_ids, 0, 0, 0])
    assert [row.text for row in decoded] == [None, "", "a cab", text_with_unknowns, "�"]


def test_text_changed_by_normalization_does_not_round_trip(model):
    assert encode_block(model, pa.array(["a▁b", "a b"]), 1)[3].to_pylist() == [
        False,
        True,
    ]


def test_handles_empty_input(spark, path):
    assert encode_pieces(table(spark, []), path).collect() == []


def test_query_round_trips_with_token_count_close_to_sentencepiece(
    spark, small_dir, library
):
    texts = dict(
        queries.read_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    actual = queries.piece_segmentations(spark, small_dir).collect()
    assert {row.doc_id: library.decode(row.ids) for row in actual} == texts
    bpe_token_count = sum(map(len, library.encode([*texts.values()])))
    assert sum(row.n_pieces for row in actual) == pytest.approx(
        bpe_token_count, rel=0.02
    )
