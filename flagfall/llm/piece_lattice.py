"""The lattice of all possible segmentations of a text under a SentencePiece model."""

import heapq
import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from flagfall.errors import InputError
from flagfall.llm.arrays import (
    SymbolSequences,
    to_list_array,
    split_at,
    append_terminator,
    unpack,
)

# Scores are fixed-point multiples of this unit, so sums and tie comparisons are exact.
SCORE_UNIT = 2.0**-20
NO_RUNNER_UP = np.iinfo(np.int64).max
_SPACE_MARK = "▁"
# This byte never occurs in valid UTF-8, so no piece can span it.
_SEPARATOR = b"\xff"
_SIZE_BITS = 8


class PieceModel:
    """A SentencePiece model with byte fallback, indexed for vectorised operations.

    Unigram scores are log-probabilities and are used directly. A BPE model provides only merge
    ranks, so its log-probabilities are estimated using Zipf's law.
    """

    def __init__(self, serialized: bytes):
        self._model = model = SentencePieceProcessor(model_proto=serialized)
        self.byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(model.is_byte, self.byte_ids)):
            raise InputError("the SentencePiece model has no byte fallback")
        ids = range(model.get_piece_size())
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        self.pieces = {
            model.id_to_piece(i).replace(_SPACE_MARK, " ").encode(): i
            for i in ids
            if not any(is_special(i) for is_special in special_checks)
        }
        self.scores = np.round(self._log_probabilities() / SCORE_UNIT).astype(np.int64)
        self.longest = max(map(len, self.pieces))

        surfaces = {i: piece for piece, i in self.pieces.items()}
        surfaces |= {i: bytes([byte]) for byte, i in enumerate(self.byte_ids)}
        surfaces[model.unk_id()] = model.decode([model.unk_id()]).encode()
        self._surfaces = pa.array([surfaces.get(i, b"") for i in ids])
        self._prefix = b" " if model.normalize("a").startswith(_SPACE_MARK) else b""

        self.is_known = np.zeros(0x110000, bool)
        self.is_known[
            [ord(c) for c in map(bytes.decode, self.pieces) if len(c) == 1]
        ] = True
        self._may_cut = np.ones((256, 256), bool)
        self._may_cut[:, 0x80:0xC0] = False
        vocab_bytes = np.frombuffer(_SEPARATOR.join(self.pieces), np.uint8)
        self._may_cut[vocab_bytes[:-1], vocab_bytes[1:]] = False
        self.trie, self.piece_at = self._trie()

    def segments(self, texts: pa.Array) -> SymbolSequences:
        """Normalise texts and split at boundaries no piece can span, treating nulls as empty."""
        raw = texts.cast(pa.binary()).fill_null(b"").to_numpy(zero_copy_only=False)
        normalized = (
            self._model.normalize(text.decode(errors="replace")) for text in raw
        )
        data, offsets = unpack(
            pa.array([t.replace(_SPACE_MARK, " ") for t in normalized], pa.string())
        )
        return split_at(data, offsets, self._may_cut[data[:-1], data[1:]])

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each id list to text. Null and out-of-vocabulary ids map to the unknown piece."""
        flat_ids = ids.flatten().cast(pa.int64()).fill_null(-1).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._surfaces)),
            flat_ids,
            self._model.unk_id(),
        )
        data, offsets = unpack(self._surfaces.take(flat_ids))
        ends = offsets[np.cumsum(ids.value_lengths().fill_null(0).to_numpy())]
        texts = [
            text.tobytes().removeprefix(self._prefix).decode(errors="replace")
            for text in np.split(data, ends)[:-1]
        ]
        return pa.array(
            texts, pa.string(), mask=ids.is_null().to_numpy(zero_copy_only=False)
        )

    def _log_probabilities(self) -> np.ndarray:
        vocab_size = self._model.get_piece_size()
        try:
            self._model.nbest_encode_as_ids("a", 1)
            scores = np.array([self._model.get_score(i) for i in range(vocab_size)])
        except RuntimeError:
            # Only unigram models support n-best encoding.
            weights, scores = 1 / np.arange(1, len(self.pieces) + 1), np.zeros(
                vocab_size
            )
            scores[list(self.pieces.values())] = np.log(weights / weights.sum())
        scores[self.byte_ids] = scores.min() - math.log(2)
        return scores

    def _trie(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the (node, byte) transition table and each node's piece id, or -1 if it has none.

        Node 0 is both the root and the dead state. Nodes 1 to 256 are the fallback bytes.
        """
        prefixes = {
            piece[:size]: 0
            for piece in self.pieces
            for size in range(1, len(piece) + 1)
        }
        nodes = dict(zip(prefixes, count(257)))
        trie = np.zeros((257 + len(nodes), 256), np.min_scalar_type(257 + len(nodes)))
        parents = [nodes.get(prefix[:-1], 0) for prefix in nodes]
        trie[parents, [prefix[-1] for prefix in nodes]] = list(nodes.values())
        piece_ids = [
            -1,
            *self.byte_ids,
            *(self.pieces.get(prefix, -1) for prefix in nodes),
        ]
        return trie, np.array(piece_ids, np.int32)


class Lattice:
    """Lattices for a batch of segments, with the Viterbi forward score at each position.

    `scores` holds each segment's best score, and `regrets` the score gap to its second-best path.
    """

    def __init__(self, model: PieceModel, segments: pa.Array):
        data, offsets = unpack(append_terminator(segments, _SEPARATOR))
        self._model, self._text = model, data.tobytes()
        self._starts = offsets[:-1]
        self._ends = offsets[1:] - 1
        code_points = np.frombuffer(
            self._text.decode(errors="replace").encode("utf-32-le"), "<u4"
        )
        self._falls_back = ~model.is_known[code_points][
            np.cumsum(data & 0xC0 != 0x80) - 1
        ]
        self._forward = np.zeros(len(data), np.int64)
        self._last_piece = np.zeros(len(data), np.int32)
        self._last_size = np.zeros(len(data), np.uint8)
        self.regrets = self._viterbi(data)[self._ends]
        self.scores = self._forward[self._ends]

    def best_paths(self) -> pa.ListArray:
        """Return the piece ids on the best path of each segment."""
        on_path = np.zeros(len(self._forward), bool)
        positions = self._ends
        while len(positions := positions.compress(self._last_size[positions] > 0)):
            on_path[positions] = True
            positions = positions - self._last_size[positions]
        ends = np.flatnonzero(on_path)
        return to_list_array(
            self._last_piece[ends], np.searchsorted(ends, np.append(0, self._ends + 1))
        )

    def ranked_paths(
        self, segments: list[int]
    ) -> Iterator[tuple[int, list[list[int]]]]:
        """Yield (score gap, ids per segment) for all paths through the joined segments, best first.

        Uses backward A* search. The forward score is an exact heuristic for the remainder of a
        path, so paths reach the start in descending order of score.
        """
        if not segments:
            return
        starts = self._starts[segments].tolist()
        ends = self._ends[segments].tolist()
        edge_cache, tiebreaker = {}, count(1)
        # On equal gaps, expand the path nearest the start first, so ties add no extra steps.
        heap = [(0, len(ends) - 1, ends[-1], 0, None)]
        while heap:
            gap, segment, position, _, tail = heapq.heappop(heap)
            if position == starts[segment]:
                if segment == 0:
                    yield gap, _backtrack_paths(tail, len(ends))
                    continue
                segment, position = segment - 1, ends[segment - 1]
            if position not in edge_cache:
                edge_cache[position] = list(self._edges_into(starts[segment], position))
            for start, piece_id, edge_gap in edge_cache[position]:
                node = (segment, piece_id, tail)
                heapq.heappush(
                    heap, (gap + edge_gap, segment, start, next(tiebreaker), node)
                )

    def _edges_into(
        self, segment_start: int, end: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (start, piece id, score gap to the best path) for each piece ending at `end`."""
        model, forward = self._model, self._forward.item
        if self._falls_back[end - 1]:
            yield end - 1, model.byte_ids[self._text[end - 1]], 0
            return
        for start in range(max(segment_start, end - model.longest), end):
            if (piece_id := model.pieces.get(self._text[start:end])) is not None:
                yield start, piece_id, forward(end) - forward(
                    start
                ) - model.scores.item(piece_id)

    def _viterbi(self, data: np.ndarray) -> np.ndarray:
        """Run Viterbi on all segments at once, byte by byte, and return each position's regret."""
        model, forward = self._model, self._forward
        regrets = np.full(len(data), NO_RUNNER_UP)
        # Pack the piece length into the low bits of the score, so the longer piece wins a tie.
        best_packed_scores = np.full(len(data), np.iinfo(np.int64).min)
        first_nodes = np.where(
            self._falls_back, data + np.uint16(1), model.trie[0, data]
        )
        order = np.argsort(self._ends - self._starts, kind="stable")
        segment_starts = self._starts[order]
        sizes = (self._ends - self._starts)[order]
        # Active prefix matches: the start offset, current end offset and trie node of each.
        match_starts = match_ends = np.zeros(0, np.int64)
        nodes = first_nodes[:0]
        for step in range(sizes.max(initial=0)):
            new_starts = (
                segment_starts[np.searchsorted(sizes, step, side="right") :] + step
            )
            nodes = np.append(
                model.trie[nodes, data[match_ends]], first_nodes[new_starts]
            )
            active_indices = np.flatnonzero(nodes)
            nodes = nodes[active_indices]
            match_starts = np.append(match_starts, new_starts)[active_indices]
            match_ends = np.append(match_ends, new_starts)[active_indices] + 1

            piece_ids = model.piece_at[nodes]
            complete = np.flatnonzero(piece_ids >= 0)
            piece_ids = piece_ids[complete]
            starts = match_starts[complete]
            ends = match_ends[complete]
            path_scores = forward[starts] + model.scores[piece_ids]
            packed_scores = path_scores << _SIZE_BITS | ends - starts
            np.maximum.at(best_packed_scores, ends, packed_scores)
            best_at_ends = best_packed_scores[ends]
            best_indices = np.flatnonzero(packed_scores == best_at_ends)
            gaps = (best_at_ends >> _SIZE_BITS) - path_scores
            gaps[best_indices] = regrets[starts[best_indices]]
            np.minimum.at(regrets, ends, gaps)
            ends = ends[best_indices]
            forward[ends], self._last_piece[ends] = (
                path_scores[best_indices],
                piece_ids[best_indices],
            )
            self._last_size[ends] = ends - starts[best_indices]
        return regrets


def _backtrack_paths(node: tuple | None, n_segments: int) -> list[list[int]]:
    paths = [[] for _ in range(n_segments)]
    while node:
        segment, piece_id, node = node
        paths[segment].append(piece_id)
    return paths
