"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013): variable-length integers with random access.

Each value is split into chunks, least significant bits first. Level k stores the k-th chunk of every value that has
one, plus a continuation bitmap. The number of set bits before a chunk is the index of the value's next chunk in the
next level, and a rank directory gives that count in constant time.
"""

from collections.abc import Sequence
from functools import cache
from typing import NamedTuple

import numpy as np

from creditloom.llm.arrays import lengths_to_offsets

_WORDS_PER_RANK = 8
_FLAG_BITS = 1 + 1 / _WORDS_PER_RANK


class Level(NamedTuple):
    """One level, packed into 64-bit words: ``chunks`` of ``width`` bits, a continuation bitmap and a rank directory.

    ``ranks`` counts the set bits before every eighth word of the ``goes_on`` bitmap. Both are empty in the last level.
    """

    width: int
    chunks: np.ndarray
    goes_on: np.ndarray
    ranks: np.ndarray

    def chunks_at(self, indices: np.ndarray) -> np.ndarray:
        """Return the chunks at ``indices``."""
        word, slot = np.divmod(indices, 64 // self.width)
        return (
            self.chunks[word] >> (slot * self.width).astype(np.uint64)
            & (1 << self.width) - 1
        )

    def goes_on_at(self, indices: np.ndarray) -> np.ndarray:
        """Return whether the continuation bit is set at each index."""
        return (
            self.goes_on[indices >> 6] >> (indices & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, indices: np.ndarray) -> np.ndarray:
        """Count the set bits before each index, using a directory entry plus the popcount of at most eight words."""
        entry = indices // (64 * _WORDS_PER_RANK)
        word = indices >> 6
        low_mask = (np.uint64(1) << (indices & 63).astype(np.uint64)) - np.uint64(1)
        counts = self.ranks[entry] + np.bitwise_count(self.goes_on[word] & low_mask)
        for lag in range(1, _WORDS_PER_RANK):
            counts += np.bitwise_count(self.goes_on.take(word - lag, mode="clip")) * (
                word % _WORDS_PER_RANK >= lag
            )
        return counts.astype(np.int64)


class Codes(NamedTuple):
    """An encoded sequence of ``length`` unsigned 32-bit integers."""

    length: int
    levels: Sequence[Level]

    @classmethod
    def of(cls, values: np.ndarray, widths: Sequence[int] | None = None) -> "Codes":
        """Encode ``values`` with the given chunk ``widths``, defaulting to those that minimize the encoded size."""
        remaining = values.astype(np.uint32)
        *inner_widths, last_width = widths or optimal_chunk_widths(remaining)
        levels = []
        for width in inner_widths:
            has_next = remaining >> width > 0
            bitmap = np.packbits(
                _pad_to_multiple(has_next, 64 * _WORDS_PER_RANK), bitorder="little"
            ).view("<u8")
            ranks = lengths_to_offsets(np.bitwise_count(bitmap))[
                :-1:_WORDS_PER_RANK
            ].astype(np.uint64)
            levels.append(Level(width, _pack_bits(remaining, width), bitmap, ranks))
            remaining = remaining[has_next] >> width
        if int(remaining.max(initial=0)) >> last_width:
            raise ValueError(f"chunks of {widths} bits do not hold the largest number")
        empty = np.empty(0, np.uint64)
        return cls(
            len(values),
            [
                *levels,
                Level(last_width, _pack_bits(remaining, last_width), empty, empty),
            ],
        )

    def at(self, positions: Sequence[int] | np.ndarray) -> np.ndarray:
        """Decode the values at ``positions``, reading only their chunks."""
        indices = np.asarray(positions, np.int64)
        if len(indices) and not 0 <= indices.min() <= indices.max() < self.length:
            raise IndexError(f"there are only {self.length} numbers")
        values = np.zeros(len(indices), np.uint32)
        pending = np.arange(len(indices))
        shift = 0
        for level in self.levels:
            values[pending] |= level.chunks_at(indices).astype(np.uint32) << shift
            if level is not self.levels[-1]:
                has_next = level.goes_on_at(indices)
                pending = pending[has_next]
                indices = level.rank(indices[has_next])
                shift = shift + level.width
        return values

    def all(self) -> np.ndarray:
        """Decode the whole sequence. Each level is read sequentially, so no rank lookups are needed."""
        first, *rest = self.levels
        shifts = np.arange(64 // first.width, dtype=np.uint64) * np.uint64(first.width)
        values = (first.chunks[:, None] >> shifts).astype(np.uint32).ravel()[
            : self.length
        ] & (1 << first.width) - 1
        if rest:
            continued_indices = np.flatnonzero(
                np.unpackbits(first.goes_on.view(np.uint8), bitorder="little").view(
                    bool
                )
            )
            values[continued_indices] |= (
                Codes(len(continued_indices), rest).all() << first.width
            )
        return values


def optimal_chunk_widths(values: np.ndarray) -> tuple[int, ...]:
    """Return the chunk widths that encode ``values`` in the fewest bits, including bitmaps and rank directories."""
    bits = max(int(values.max(initial=0)).bit_length(), 1)
    chunk_counts = [
        len(values),
        *(np.count_nonzero(values >= 1 << shift) for shift in range(1, bits)),
    ]

    @cache
    def find_best_split(shift: int) -> tuple[float, tuple[int, ...]]:
        candidates = [
            (chunk_counts[shift] * 64 / (64 // (bits - shift)), (bits - shift,))
        ]
        for width in range(1, bits - shift):
            cost, widths = find_best_split(shift + width)
            candidates.append(
                (
                    cost + chunk_counts[shift] * (64 / (64 // width) + _FLAG_BITS),
                    (width, *widths),
                )
            )
        return min(candidates)

    return find_best_split(0)[1]


def _pad_to_multiple(values: np.ndarray, multiple: int) -> np.ndarray:
    return np.pad(values, (0, -len(values) % multiple))


def _pack_bits(values: np.ndarray, width: int) -> np.ndarray:
    slots = _pad_to_multiple(values & (1 << width) - 1, 64 // width).reshape(
        -1, 64 // width
    )
    words = np.zeros(len(slots), np.uint64)
    for slot, chunks in enumerate(slots.T):
        words |= chunks.astype(np.uint64) << slot * width
    return words
