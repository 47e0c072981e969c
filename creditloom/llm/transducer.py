"""SentencePiece tokenization implemented as a weighted finite-state transducer from characters to piece ids.

The transducer combines three components. The normaliser maps a space to the SentencePiece space marker. The lexicon
is the closure of a trie that emits a piece id at each final state. Byte fallback emits the UTF-8 bytes of an
out-of-vocabulary character. Composing them with a text produces a lattice, whose shortest path in the tropical
semiring (min, +) is the encoding.

In a unigram model, a piece's weight is its negative log probability. BPE scores are merge priorities and are not
additive. However, a piece sequence is the BPE encoding if and only if every adjacent pair is the encoding of its own
text (Berglund and van der Merwe, 2023). For BPE, the lattice is therefore also composed with an acceptor whose state
is the previous piece, with weight 0 for valid pairs and infinity otherwise. Its arcs are computed lazily.
"""

from collections.abc import Mapping
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from creditloom.llm.arrays import (
    code_points,
    from_strings,
    lengths_to_offsets,
    to_lists,
)
from creditloom.llm.piece_model import SPACE_MARK, PieceModel

_UNKNOWN_PENALTY = 10
_MAX_CACHED_ARCS = 1_000_000
# Too few segments exceed this length to benefit from vectorization, so deeper arcs are processed one at a time.
_MAX_VECTORIZED_DEPTH = 128


class Lattice(NamedTuple):
    """Lattice arcs as parallel arrays of start positions, end positions and emitted piece ids."""

    starts: np.ndarray
    ends: np.ndarray
    pieces: np.ndarray


class MergeAcceptor:
    """Acceptor for valid BPE encodings. ``blank_id`` is both the initial state and the byte fallback label."""

    def __init__(self, model: PieceModel, blank_id: int) -> None:
        self._texts = model.pieces | {blank_id: ""}
        self._states = blank_id + 1
        self._priorities = {
            text: model.scores[piece] for piece, text in model.pieces.items()
        }
        self._arcs: dict[int, float] = {}

    def weight(self, state: int, piece: int) -> float:
        """Return 0 if ``piece`` can follow the previous piece ``state``, or infinity otherwise."""
        arc = state * self._states + piece
        if arc not in self._arcs:
            if len(self._arcs) >= _MAX_CACHED_ARCS:
                self._arcs.clear()
            pair = [text for text in (self._texts[state], self._texts[piece]) if text]
            self._arcs[arc] = (
                0.0
                if _apply_bpe_merges("".join(pair), self._priorities) == pair
                else np.inf
            )
        return self._arcs[arc]

    def weights(self, states: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """Return the ``weight`` of each arc in a batch, looking up each distinct arc once."""
        inverse_indices, arcs = pd.factorize(
            states.astype(np.int64) * self._states + pieces
        )
        states_and_pieces = (part.tolist() for part in np.divmod(arcs, self._states))
        return np.fromiter(map(self.weight, *states_and_pieces), np.float32, len(arcs))[
            inverse_indices
        ]


class Transducer:
    """Compiled SentencePiece transducer. State 0 is the trie root, and trie arc i leads to state i + 1."""

    def __init__(self, model: PieceModel) -> None:
        self._blank = len(model.scores)
        self._byte_ids = np.array(model.byte_ids, np.int32)
        # The single-state normaliser reduces to a lookup table from characters to lexicon symbols; 0 means unknown.
        alphabet = {
            character: i
            for i, character in enumerate(
                sorted(set("".join(model.pieces.values()))), 1
            )
        }
        self._symbols = np.zeros(0x110000, np.int32)
        self._n_symbols = len(alphabet) + 1
        self._symbols[[*map(ord, alphabet)]] = [*alphabet.values()]
        self._symbols[ord(" ")] = alphabet[SPACE_MARK]
        arcs, final_states = {}, {}
        for piece, text in model.pieces.items():
            state = 0
            for character in text:
                state = arcs.setdefault(
                    state * self._n_symbols + alphabet[character], len(arcs) + 1
                )
            final_states[state] = piece
        self._arcs, self._emits = pd.Index(list(arcs)), np.full(
            len(arcs) + 1, self._blank, np.int32
        )
        self._emits[list(final_states)] = list(final_states.values())
        if model.is_bpe:
            self._weights, self._acceptor = np.zeros(
                self._blank + 1, np.float32
            ), MergeAcceptor(model, self._blank)
        else:
            fallback_score = (
                min(model.scores[piece] for piece in model.pieces) - _UNKNOWN_PENALTY
            )
            self._weights = -np.array([*model.scores, fallback_score], np.float32)
            self._acceptor = None

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as the token ids on the shortest path through its lattice."""
        data, text_offsets = from_strings(texts)
        characters, offsets = code_points(data)
        lattice = self._compose(
            self._symbols[characters], np.searchsorted(offsets, text_offsets)
        )
        starts, pieces = self._shortest_path(lattice, len(characters))
        is_fallback = np.zeros(len(characters), bool)
        is_fallback[starts[pieces == self._blank]] = True
        token_ids = np.full(len(data), -1, np.int32)
        token_ids[offsets[starts]] = pieces
        token_ids = np.where(
            np.repeat(is_fallback, np.diff(offsets)), self._byte_ids[data], token_ids
        )
        return to_lists(
            token_ids[token_ids >= 0], lengths_to_offsets(token_ids >= 0)[text_offsets]
        )

    def _compose(self, symbols: np.ndarray, text_offsets: np.ndarray) -> Lattice:
        """Build the lattice by traversing the trie from all positions at once. Arcs are ordered shortest first."""
        starts = ends = np.arange(len(symbols), dtype=np.int32)
        is_within_text = np.ones(len(symbols) + 1, bool)
        is_within_text[text_offsets] = False
        states = np.zeros(len(symbols), np.int64)
        arc_batches = []
        while len(states) or not arc_batches:
            states = (
                self._arcs.get_indexer(states * self._n_symbols + symbols[ends]) + 1
            )
            ends = ends + 1
            pieces = self._emits[states]
            # Every single character gets an arc, using byte fallback if it is out of vocabulary.
            is_arc = (pieces != self._blank) | (not arc_batches)
            arc_batches.append((starts[is_arc], ends[is_arc], pieces[is_arc]))
            is_active = (states > 0) & is_within_text[ends]
            starts = starts[is_active]
            ends = ends[is_active]
            states = states[is_active]
        return Lattice(*map(np.concatenate, zip(*arc_batches)))

    def _shortest_path(
        self, lattice: Lattice, length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and piece ids of the arcs on the shortest path.

        Every path visits the positions that no arc spans, so the segments between them are solved in parallel. A
        prefix has a unique BPE encoding, so only one acceptor state has finite weight at each position.
        """
        n_opened, n_closed = (
            np.bincount(idx, minlength=length + 1)
            for idx in (lattice.starts + 1, lattice.ends)
        )
        is_boundary = np.cumsum(n_opened - n_closed) == 0
        segment_starts = np.maximum.accumulate(
            np.arange(length + 1, dtype=np.int32) * is_boundary
        )
        depths = lattice.ends - segment_starts[lattice.starts]
        order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max(initial=0))), kind="stable"
        )
        distance = np.where(is_boundary, 0, np.inf).astype(np.float32)
        state = np.full(length + 1, self._blank, np.int32)
        best_cost = np.full(length + 1, np.inf, np.float32)
        best_arc = np.zeros(length + 1, np.int64)
        depth_offsets = np.cumsum(
            np.bincount(depths, minlength=1)[:_MAX_VECTORIZED_DEPTH]
        ).tolist()
        for first, end in pairwise(depth_offsets):
            arcs = order[first:end]
            starts = lattice.starts[arcs]
            ends = lattice.ends[arcs]
            pieces = lattice.pieces[arcs]
            costs = distance[starts] + self._weights[pieces]
            if self._acceptor:
                costs += self._acceptor.weights(state[starts], pieces)
            np.minimum.at(best_cost, ends, costs)
            is_best = costs == best_cost[ends]
            np.maximum.at(best_arc, ends[is_best], arcs[is_best])
            inner_ends = ends[is_best & ~is_boundary[ends]]
            distance[inner_ends], state[inner_ends] = (
                best_cost[inner_ends],
                lattice.pieces[best_arc[inner_ends]],
            )
        for arc in order[depth_offsets[-1] :]:
            start = lattice.starts.item(arc)
            end = lattice.ends.item(arc)
            piece = lattice.pieces.item(arc)
            if self._acceptor and self._acceptor.weight(state.item(start), piece):
                continue
            if (cost := distance[start] + self._weights[piece]) <= best_cost[end]:
                best_cost[end], best_arc[end] = cost, arc
                if not is_boundary[end]:
                    distance[end], state[end] = cost, piece
        positions = np.flatnonzero(is_boundary)[1:]
        on_path = np.zeros(len(depths), bool)
        while len(positions):
            on_path[best_arc[positions]] = True
            positions = lattice.starts[best_arc[positions]]
            positions = positions[~is_boundary[positions]]
        return lattice.starts[on_path], lattice.pieces[on_path]


def _apply_bpe_merges(text: str, priorities: Mapping[str, float]) -> list[str]:
    """Apply BPE to a short string by repeatedly merging the highest-priority adjacent pair, leftmost first on ties."""
    parts = list(text)
    while len(parts) > 1:
        scores = [
            priorities.get(left + right, -np.inf) for left, right in pairwise(parts)
        ]
        if (best_score := max(scores)) == -np.inf:
            break
        merge_index = scores.index(best_score)
        parts[merge_index] += parts.pop(merge_index + 1)
    return parts
