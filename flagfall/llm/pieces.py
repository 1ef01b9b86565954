"""SentencePiece n-best encoding and decoding of whole texts.

Training on multiple segmentations of a text (subword regularisation) makes a model robust to how
its input is tokenised.

A text's lattice decomposes into segments, roughly words, whose boundaries no piece can span.
Forward Viterbi runs once per distinct segment in a block. Substituting any one segment's
second-best path gives a valid segmentation, so the n best can differ from the best path only in
the n - 1 segments with the smallest score gaps. Backward A* searches only those segments, and the
result is exact for a text of any length.
"""

from functools import lru_cache
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.errors import InputError
from flagfall.llm.arrays import sizes_to_offsets, expand_codes
from flagfall.llm.piece_lattice import NO_RUNNER_UP, SCORE_UNIT, Lattice, PieceModel
from flagfall.llm.tasks import add_columns

_EDIT_TYPE = "struct<start: int, end: int, ids: array<int>>"
_ALTERNATIVE_TYPE = f"struct<score: double, edits: array<{_EDIT_TYPE}>>"
_ENCODED_SCHEMA = f"ids array<int>, score double, alternatives array<{_ALTERNATIVE_TYPE}>, round_trip boolean"


def encode_pieces(docs: DataFrame, model_path: str, n_best: int = 4) -> DataFrame:
    """Add the `ids` and `score` of each document's best segmentation, plus its alternatives.

    `alternatives` has up to `n_best - 1` entries, best first. Each has a `score` and the `edits`
    to apply to `ids`; `segmentations` expands them to full id lists. Tie-breaking is deterministic.
    `round_trip` indicates whether `ids` decode to the original text, and is false only if the
    model's normalisation changes it. For BPE, the best path may differ from merge-order encoding.

    A null or empty text has no ids, score 0 and no alternatives. Out-of-vocabulary characters fall
    back to byte pieces. Rows are encoded independently, and result columns overwrite existing
    columns of the same name.
    """
    if n_best < 1:
        raise InputError("n_best has to be at least 1")
    model_broadcast = _broadcast_model(docs, model_path)
    return add_columns(
        docs,
        ["text"],
        lambda texts: encode_block(_load_model(model_broadcast.value), texts, n_best),
        _ENCODED_SCHEMA,
    )


def decode_pieces(df: DataFrame, model_path: str) -> DataFrame:
    """Decode each row's `ids` into the `text` column.

    Null `ids` give a null text. Control pieces are skipped, out-of-vocabulary ids decode as the
    unknown piece, and invalid UTF-8 bytes become U+FFFD.
    """
    model_broadcast = _broadcast_model(df, model_path)
    return add_columns(
        df,
        ["ids"],
        lambda ids: [_load_model(model_broadcast.value).decode(ids)],
        "text string",
    )


def segmentations() -> Column:
    """Expand `encode_pieces` output into the full id list of each segmentation, best first."""

    def apply_edit(ids: Column, edit: Column) -> Column:
        suffix = F.slice(ids, edit["end"] + 1, F.size(ids))
        return F.concat(F.slice(ids, 1, edit["start"]), edit["ids"], suffix)

    alternative_ids = F.transform(
        "alternatives",
        lambda alt: F.aggregate(F.reverse(alt["edits"]), F.col("ids"), apply_edit),
    )
    return F.concat(F.array("ids"), alternative_ids)


def encode_block(model: PieceModel, texts: pa.Array, n_best: int) -> tuple:
    """Encode a block of texts and return the values of the columns that `encode_pieces` adds."""
    symbols = model.segments(texts)
    segments, codes = symbols.distinct()
    lattice = Lattice(model, segments)
    paths = lattice.best_paths()
    ids = expand_codes(paths, codes, symbols.rows)
    scores = np.diff(sizes_to_offsets(lattice.scores[codes])[symbols.rows])
    sizes = np.diff(paths.offsets.to_numpy())
    alternatives = [
        [
            {"score": (score - gap) * SCORE_UNIT, "edits": edits}
            for gap, edits in _next_best_segmentations(
                lattice, paths, sizes, row_codes, n_best - 1
            )
        ]
        for score, row_codes in zip(
            scores.tolist(), np.split(codes, symbols.rows[1:-1])
        )
    ]
    return (
        ids,
        scores * SCORE_UNIT,
        alternatives,
        pc.equal(model.decode(ids), texts.fill_null("")),
    )


def _next_best_segmentations(
    lattice: Lattice,
    paths: pa.ListArray,
    sizes: np.ndarray,
    codes: np.ndarray,
    limit: int,
) -> list[tuple[int, list[dict]]]:
    """Return the score gap and edits for up to `limit` next-best segmentations of one text."""
    regrets = lattice.regrets[codes]
    candidates = np.sort(np.argsort(regrets, kind="stable")[:limit])
    candidates = candidates[regrets[candidates] != NO_RUNNER_UP]
    candidate_codes = codes[candidates].tolist()
    starts = sizes_to_offsets(sizes[codes])[candidates].tolist()
    best_path = [paths[code].values.to_numpy().tolist() for code in candidate_codes]
    alternatives = (
        result
        for result in lattice.ranked_paths(candidate_codes)
        if result[1] != best_path
    )

    def build_edits(path: list[list[int]]) -> list[dict]:
        return [
            {"start": start, "end": start + len(best_ids), "ids": ids}
            for start, best_ids, ids in zip(starts, best_path, path)
            if ids != best_ids
        ]

    return [(gap, build_edits(path)) for gap, path in islice(alternatives, limit)]


def _broadcast_model(df: DataFrame, model_path: str) -> Broadcast:
    """Broadcast the serialised model so that executors do not need access to the file."""
    return df.sparkSession.sparkContext.broadcast(Path(model_path).read_bytes())


@lru_cache(maxsize=1)
def _load_model(serialized: bytes) -> PieceModel:
    return PieceModel(serialized)
