"""SentencePiece tokenization as a best-path (Viterbi) search over a lattice.

Each node is a piece at a position in the text, with edges to the pieces that start where it ends. In a
unigram model, an edge's weight is the score of the next piece. A BPE model has no such scores, but its
encoding is the only sequence in which every adjacent pair re-encodes to the same two pieces. These edges
get weight 0 and all others -inf, so the same max-plus algebra recovers the exact BPE encoding.
"""

import re
from array import array
from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from starloom.llm.arrays import (
    to_list_array,
    to_binary_array,
    lengths_to_offsets,
    utf8_bytes,
)

_SPACE_MARKER = "▁"
_MAX_REMEMBERED = 400_000
_MAX_REMEMBERED_BYTES = 64

# Concatenated protobuf messages are merged. This normalizer spec disables the character map, dummy
# prefix and trimming, so appending it to a model lets it encode any substring of normalized text as is.
_IDENTITY_NORMALIZER_SPEC = b"\x1a\x06\x12\x00\x18\x00\x20\x00"

Span = tuple[int, int]


class Lattice:
    """Per-task tokenization lattice for a model. All methods except ``normalize`` expect normalized text."""

    def __init__(self, model: bytes) -> None:
        self.normalize = SentencePieceProcessor(model_proto=model).normalize
        self._processor = processor = SentencePieceProcessor(
            model_proto=model + _IDENTITY_NORMALIZER_SPEC
        )
        ids = list(range(len(processor)))
        self._pieces = processor.id_to_piece(ids)
        is_special = np.any(
            [
                processor.is_byte(ids),
                processor.is_control(ids),
                processor.is_unknown(ids),
            ],
            axis=0,
        )
        regular_ids = np.flatnonzero(~is_special).tolist()
        self._scores = dict(
            zip(
                (self._pieces[id_] for id_ in regular_ids),
                processor.get_score(regular_ids),
                strict=True,
            )
        )
        self.longest = max(map(len, self._scores))
        self._splits_at_spaces = not re.search(
            f"[^{_SPACE_MARKER}\0]{_SPACE_MARKER}", "\0".join(self._scores)
        )
        self._is_unigram = _supports_nbest(processor)
        self._steps: dict[tuple[str, str], float] = {}
        self._words: dict[bytes, bytes] = {}
        self._spellings: pa.Array | None = None

    def states(self, text: str, boundary: int) -> list[Span]:
        """Return the spans of all pieces that start before ``boundary`` and end at or after it."""
        if boundary == 0:
            return [(0, 0)]
        starts = range(max(boundary - self.longest, 0), boundary)
        return [
            (start, end)
            for start in starts
            for end in self._ends(text, start)
            if end >= boundary
        ]

    def transfer(self, text: str, start: int, end: int) -> np.ndarray:
        """Return the best path weight from each state at ``start`` to each state at ``end``, up to a constant.

        All paths pass through positions that no piece spans, so the text between two such positions only
        adds a constant and can be skipped.
        """
        entry_states = self.states(text, start)
        exit_states = self.states(text, end)
        first_split = next(
            (pos for pos in range(start, end) if self._is_closed(text, pos)), None
        )
        if first_split is None:
            return self._best_weights(text, entry_states, exit_states)
        last_split = next(
            pos
            for pos in reversed(range(first_split, end))
            if self._is_closed(text, pos)
        )
        entry_weights = self._best_weights(
            text, entry_states, self.states(text, first_split)
        ).max(axis=1, keepdims=True)
        return entry_weights + self._best_weights(
            text, [(last_split, last_split)], exit_states
        )

    def backtrace(self, segments: Sequence[str]) -> pa.ListArray:
        """Return the best-path piece ids for each segment. Segments must align with that path's piece boundaries.

        No piece spans the start of a word, so each distinct word is encoded once by the SentencePiece processor.
        """
        data, offsets = utf8_bytes(pa.array(segments, pa.large_string()))
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._splits_at_spaces:
            first, second, third = _SPACE_MARKER.encode()
            spaces = np.flatnonzero(
                (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
            )
            is_boundary[spaces[np.diff(spaces, prepend=-4) > 3]] = True
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(data, boundaries).dictionary_encode()
        packed_ids = pa.array(
            self._traced(words.dictionary.to_numpy(zero_copy_only=False)),
            pa.large_binary(),
        )
        ids, id_offsets = utf8_bytes(packed_ids.take(words.indices))
        return to_list_array(
            ids.view(np.int32), id_offsets[np.searchsorted(boundaries, offsets)] // 4
        )

    def spell(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes, skipping control pieces and null or unknown ids."""
        if self._spellings is None:
            self._spellings = pa.array(
                [*map(self._spelling, range(len(self._pieces))), b""], pa.large_binary()
            )
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        data, offsets = utf8_bytes(
            self._spellings.take(
                np.minimum(flat_ids.view(np.uint32), len(self._pieces))
            )
        )
        texts = to_binary_array(
            data,
            offsets[lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())],
        )
        if self.normalize("a").startswith(_SPACE_MARKER):
            return pc.if_else(
                pc.starts_with(texts, " "),
                pc.binary_replace_slice(texts, 0, 1, b""),
                texts,
            )
        return texts

    def _spelling(self, id_: int) -> bytes:
        piece = self._pieces[id_]
        if piece in self._scores:
            return piece.replace(_SPACE_MARKER, " ").encode()
        return bytes.fromhex(piece[3:5]) if self._processor.is_byte(id_) else b""

    def _ends(self, text: str, start: int) -> list[int]:
        """Return the end positions of the pieces that begin at ``start``.

        A single character always matches, because the model falls back to bytes or the unknown piece.
        """
        candidate_ends = range(start + 2, min(start + self.longest, len(text)) + 1)
        return [
            start + 1,
            *(end for end in candidate_ends if text[start:end] in self._scores),
        ]

    def _is_closed(self, text: str, pos: int) -> bool:
        starts = reversed(range(max(pos - self.longest, 0), pos))
        return all(self._ends(text, start)[-1] <= pos for start in starts)

    def _best_weights(
        self, text: str, entry_states: list[Span], exit_states: list[Span]
    ) -> np.ndarray:
        """Run a vectorized Viterbi forward pass, tracking each node's best weight from every entry state."""
        unreachable = np.full(len(entry_states), -np.inf)
        forward: dict[int, dict[int, np.ndarray]] = defaultdict(dict)
        for i, (start, end) in enumerate(entry_states):
            forward[end][start] = np.where(
                np.arange(len(entry_states)) == i, 0.0, unreachable
            )
        for pos in range(min(forward), max(start for start, _ in exit_states) + 1):
            predecessors = [
                (text[start:pos], weights) for start, weights in forward[pos].items()
            ]
            for end in self._ends(text, pos) if predecessors else ():
                for previous, weights in predecessors:
                    if (edge_weight := self._step(previous, text[pos:end])) > -np.inf:
                        forward[end][pos] = np.maximum(
                            forward[end].get(pos, unreachable), weights + edge_weight
                        )
        return np.stack(
            [forward[end].get(start, unreachable) for start, end in exit_states], axis=1
        )

    def _step(self, previous: str, piece: str) -> float:
        if self._is_unigram:
            return self._scores.get(piece, 0.0)
        if (previous, piece) not in self._steps:
            if len(self._steps) > _MAX_REMEMBERED:
                self._steps.clear()
            parts = [part for part in (previous, piece) if part in self._scores]
            is_valid_pair = self._processor.encode(
                "".join(parts)
            ) == self._processor.piece_to_id(parts)
            self._steps[previous, piece] = 0.0 if is_valid_pair else -np.inf
        return self._steps[previous, piece]

    def _traced(self, words: Sequence[bytes]) -> list[bytes]:
        """Encode each word as packed int32 piece ids, caching the results for short words."""
        if len(self._words) > _MAX_REMEMBERED:
            self._words.clear()
        packed_ids = list(map(self._words.get, words))
        cache_misses = [i for i, ids in enumerate(packed_ids) if ids is None]
        encoded = (
            self._processor.encode([words[i] for i in cache_misses], num_threads=1)
            if cache_misses
            else []
        )
        for i, ids in zip(cache_misses, encoded, strict=True):
            packed_ids[i] = array("i", ids).tobytes()
        self._words.update(
            (words[i], packed_ids[i])
            for i in cache_misses
            if len(words[i]) <= _MAX_REMEMBERED_BYTES
        )
        return packed_ids


def viterbi_states(matrices: Sequence[np.ndarray]) -> list[int]:
    """Return the best-path state at each boundary of consecutive transfer matrices, including both endpoints.

    The max-plus product is associative, so adjacent matrices are multiplied pairwise in a tree reduction.
    On the down-sweep, the states on either side of a pair determine the state between its two matrices.
    """
    if len(matrices) == 1:
        return [
            int(state)
            for state in np.unravel_index(matrices[0].argmax(), matrices[0].shape)
        ]
    pairs = list(zip(matrices[::2], matrices[1::2], strict=False))
    products = [(left[:, :, None] + right).max(axis=1) for left, right in pairs]
    outer_states = viterbi_states([*products, *matrices[2 * len(pairs) :]])
    states = []
    for (left, right), entry_state, exit_state in zip(
        pairs, outer_states, outer_states[1:], strict=False
    ):
        states += [
            entry_state,
            int(np.argmax(left[entry_state] + right[:, exit_state])),
        ]
    return states + outer_states[len(pairs) :]


def _supports_nbest(processor: SentencePieceProcessor) -> bool:
    """Check for n-best encoding, which only unigram models support. The API does not expose the model type."""
    try:
        return bool(processor.nbest_encode("a", nbest_size=1))
    except RuntimeError:
        return False
