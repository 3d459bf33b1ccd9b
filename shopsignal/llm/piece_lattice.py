"""Viterbi search over a SentencePiece lattice, in the max-plus semiring.

A path's state is its last piece. In a unigram model, the transition score is the piece's log
probability. In a BPE model, it is 0 if encoding the concatenation of two pieces reproduces the same
pair, and negative infinity otherwise. Exactly one path then has a finite score: the BPE encoding of
the full text.
"""

import math
import sys
from collections import defaultdict
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from shopsignal.llm.text import strings, utf8_buffers
from shopsignal.llm.word_cache import ID_LISTS, WordCache

SPACE_MARK = "▁"
UNKNOWN_PENALTY = 10.0
NEG_INF = -math.inf
MAX_CACHED_PAIRS = 1 << 20

# The (start, end) offsets of a piece in a chunk's text.
State = tuple[int, int]

# The cumulative score, the last piece, and a backpointer to the preceding path.
Path = tuple[float, str, "Path | None"]


class Chunk(NamedTuple):
    """A chunk covering the pieces that start in ``text[begin:stop]``, plus overlapping context."""

    text: str
    begin: int
    stop: int


class Lattice:
    """A lattice over a model's vocabulary, with whitespace markers replaced by literal spaces."""

    def __init__(self, model: bytes):
        proto = ModelProto.FromString(model)
        types = ModelProto.SentencePiece
        self._is_bpe = proto.trainer_spec.model_type == TrainerSpec.BPE
        if not self._is_bpe and proto.trainer_spec.model_type != TrainerSpec.UNIGRAM:
            raise ValueError("only unigram and BPE models are supported")
        if any(
            piece.type in (types.USER_DEFINED, types.UNUSED) for piece in proto.pieces
        ):
            raise ValueError("user-defined and unused pieces are not supported")
        self._processor = SentencePieceProcessor(model_proto=model)
        self.has_dummy_prefix = proto.normalizer_spec.add_dummy_prefix
        self.unknown_id = self._processor.unk_id()

        self._ids = {}
        self._scores = {}
        self._byte_ids = {}
        surfaces = [b""] * len(proto.pieces)
        surfaces[self.unknown_id] = proto.trainer_spec.unk_surface.encode()
        for piece_id, piece in enumerate(proto.pieces):
            if piece.type == types.BYTE:
                surfaces[piece_id] = bytes.fromhex(piece.piece[3:5])
                self._byte_ids[surfaces[piece_id][0]] = piece_id
            elif piece.type == types.NORMAL:
                text = piece.piece.replace(SPACE_MARK, " ")
                self._ids[text], self._scores[text] = piece_id, piece.score
                surfaces[piece_id] = text.encode()
        self.surfaces = pa.array(surfaces, pa.large_binary())
        self._longest = max(map(len, self._ids))
        self._unknown_score = min(self._scores.values()) - UNKNOWN_PENALTY
        self._prefixes = {
            text[:end] for text in self._ids for end in range(1, len(text))
        }

        # Two characters that are never adjacent within a piece force a boundary on every path.
        self._neighbours = {a + b for text in self._ids for a, b in pairwise(text)}
        self._may_join = np.zeros((256, 256), bool)
        self._may_join[:, 0x80:0xC0] = True
        for a, b in self._neighbours:
            self._may_join[a.encode()[-1], b.encode()[0]] = True
        self._may_precede: dict[str, dict[str, bool]] = defaultdict(dict)
        self._remembered_pairs = 0
        self._stretches = WordCache(self._encode_stretches)

    def normalise(self, text: str) -> str:
        return self._processor.normalize(text).replace(SPACE_MARK, " ")

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Encode normalised texts as token ids, caching each segment between forced boundaries."""
        data, offsets = utf8_buffers(pa.array(texts, pa.large_string()))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._may_join.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        return self._stretches.encode(
            strings(data, bounds), np.searchsorted(bounds, offsets)
        )

    def chunks(self, text: str, size: int) -> list[Chunk]:
        """Split a normalised text every ``size`` characters, ignoring token boundaries."""
        chunks = []
        for begin in range(0, max(len(text), 1), size):
            left = max(begin - self._longest, 0)
            stop = min(begin + size, len(text))
            chunks.append(
                Chunk(text[left : stop + self._longest], begin - left, stop - left)
            )
        return chunks

    def transfer(self, chunk: Chunk) -> np.ndarray:
        """Compute a chunk's transfer matrix: the best score for each entry and exit state pair.

        The text between the first and last forced boundaries only adds a constant and is skipped.
        """
        text, begin, stop = chunk
        entry_states = self._states(text, begin)
        exit_states = self._states(text, stop)

        def score_exits(entry: State) -> list[float]:
            paths = self._sweep(text, entry, stop)
            return [
                paths[state][0] if state in paths else NEG_INF for state in exit_states
            ]

        if not (boundaries := self._meetings(chunk)):
            return np.array([score_exits(entry) for entry in entry_states])
        first, last = boundaries
        head_scores = [self._best(text, entry, first)[0] for entry in entry_states]
        return np.add.outer(head_scores, score_exits((last, last)))

    def backtrace(
        self, chunk: Chunk, entry_idx: int, exit_idx: int
    ) -> tuple[list[int], str, list[int]]:
        """Return the path between two states as (head ids, middle text to ``encode``, tail ids)."""
        text, begin, stop = chunk
        start = self._states(text, begin)[entry_idx]
        target = self._states(text, stop)[exit_idx]
        if not (boundaries := self._meetings(chunk)):
            return self._ids_of(self._sweep(text, start, stop)[target]), "", []
        first, last = boundaries
        head = self._best(text, start, first)
        tail = self._sweep(text, (last, last), stop)[target]
        return self._ids_of(head), text[first:last], self._ids_of(tail)

    def _states(self, text: str, offset: int) -> list[State]:
        """List the pieces that start before ``offset`` and end at or after it.

        Adjacent chunks list the states at their shared boundary in the same order.
        """
        spans = (
            (start, end)
            for start in range(max(offset - self._longest, 0), offset)
            for end in range(offset, min(start + self._longest, len(text)) + 1)
        )
        return [(a, b) for a, b in spans if b - a == 1 or text[a:b] in self._ids] or [
            (0, 0)
        ]

    def _meetings(self, chunk: Chunk) -> tuple[int, int] | None:
        """Find a chunk's first and last forced boundaries (offsets that no piece spans), if any."""

        def is_boundary(offset: int) -> bool:
            return (
                not offset
                or chunk.text[offset - 1 : offset + 1] not in self._neighbours
            )

        offsets = range(chunk.begin, chunk.stop)
        first = next(filter(is_boundary, offsets), None)
        return (
            None
            if first is None
            else (first, next(filter(is_boundary, reversed(offsets))))
        )

    def _sweep(self, text: str, entry: State, stop: int) -> dict[State, Path]:
        """Run the forward pass, returning the best path from ``entry`` to each state at ``stop``."""
        paths_by_end: dict[int, list[Path]] = defaultdict(list)
        paths_by_end[entry[1]].append((0.0, text[entry[0] : entry[1]], None))
        for start in range(entry[1], stop):
            predecessors = paths_by_end.pop(start, None)
            if not predecessors:
                continue
            for end in range(start + 1, len(text) + 1):
                piece = text[start:end]
                if end == start + 1 or piece in self._ids:
                    if path := self._extend(predecessors, piece):
                        paths_by_end[end].append(path)
                if piece not in self._prefixes:
                    break
        return {
            (end - len(path[1]), end): path
            for end, paths in paths_by_end.items()
            for path in paths
        }

    def _extend(self, predecessors: list[Path], piece: str) -> Path | None:
        if not self._is_bpe:
            best = max(predecessors, key=lambda path: path[0])
            return best[0] + self._scores.get(piece, self._unknown_score), piece, best
        pair_cache = self._may_precede[piece]
        for path in predecessors:
            if (is_valid := pair_cache.get(path[1])) is None:
                is_valid = pair_cache[sys.intern(path[1])] = self._stays_apart(
                    path[1], piece
                )
                self._remembered_pairs += 1
                if self._remembered_pairs % MAX_CACHED_PAIRS == 0:
                    self._may_precede.clear()
            if is_valid:
                return 0.0, piece, path
        return None

    def _best(self, text: str, entry: State, stop: int) -> Path:
        paths = self._sweep(text, entry, stop).values()
        return max(paths, key=lambda path: path[0], default=(NEG_INF, "", None))

    def _stays_apart(self, left: str, right: str) -> bool:
        """Check whether BPE merges (highest score first, leftmost on ties) reproduce this pair."""
        symbols = list(left + right)
        while len(symbols) > 1:
            scores = [self._scores.get(a + b, NEG_INF) for a, b in pairwise(symbols)]
            best_idx = scores.index(max(scores))
            if scores[best_idx] == NEG_INF:
                break
            symbols[best_idx : best_idx + 2] = [
                symbols[best_idx] + symbols[best_idx + 1]
            ]
        return symbols == ([left, right] if left else [right])

    def _ids_of(self, path: Path) -> list[int]:
        """Convert a path to token ids.

        Out-of-vocabulary characters use byte fallback if available, and the unknown id otherwise.
        """
        ids = []
        while path[2]:
            _, piece, path = path
            if piece in self._ids or not self._byte_ids:
                ids.append(self._ids.get(piece, self.unknown_id))
            else:
                ids += [self._byte_ids[byte] for byte in reversed(piece.encode())]
        return ids[::-1]

    def _encode_stretches(self, texts: list[str]) -> pa.ListArray:
        return pa.array(
            [self._ids_of(self._best(text, (0, 0), len(text))) for text in texts],
            ID_LISTS,
        )


@lru_cache(maxsize=1)
def lattice_of(model: bytes) -> Lattice:
    """Return the worker's shared lattice, so that its caches are reused across tasks."""
    return Lattice(model)


def max_plus(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left[:, :, None] + right[None, :, :]).max(axis=1)


def best_states(matrices: list[np.ndarray]) -> list[int]:
    """Return the best path's state index before each chunk and after the last one.

    Adjacent matrices are multiplied in a tree reduction. The down-sweep then recovers the state
    between the two factors of each product.
    """
    if len(matrices) == 1:
        return [0, int(matrices[0][0].argmax())]
    pairs = list(zip(matrices[::2], matrices[1::2]))
    parent_states = best_states(
        [max_plus(*pair) for pair in pairs] + matrices[2 * len(pairs) :]
    )
    states = []
    for (left, right), (entry_idx, exit_idx) in zip(pairs, pairwise(parent_states)):
        states += [entry_idx, int((left[entry_idx] + right[:, exit_idx]).argmax())]
    return states + parent_states[len(pairs) :]
