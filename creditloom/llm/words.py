"""Word splitting, shingling and MinHash signatures for batches of texts."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from creditloom.llm.arrays import lengths_to_offsets, mix64, span_indices, take_rows


class Words(NamedTuple):
    """Dictionary-encoded words for a batch. Each text is a row of ``codes`` that index into ``vocabulary``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word. Hashes are deterministic across tasks."""
        words = self.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def split_words(texts: pa.Array) -> Words:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    rows = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    nonempty = pc.binary_length(rows.values).to_numpy() > 0
    encoded = rows.values.filter(nonempty).dictionary_encode()
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        lengths_to_offsets(nonempty)[rows.offsets.to_numpy()],
    )


def split_alphanumeric_words(texts: pa.Array) -> Words:
    """Split texts into lowercase alphanumeric tokens, running the expensive regex only once per distinct word."""
    words = split_words(texts)
    tokens = split_words(
        pc.replace_substring_regex(
            pc.utf8_lower(words.vocabulary), r"[^\p{L}\p{N}]+", " "
        )
    )
    positions, offsets = take_rows(tokens.offsets, words.codes)
    return Words(tokens.vocabulary, tokens.codes[positions], offsets[words.offsets])


def shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of each text's ``width``-word shingles, in order, and their row offsets.

    A text with fewer than ``width`` words produces one shingle; an empty text produces none.
    """
    hashes = words.vocabulary_hashes()[words.codes]
    n_words = np.diff(words.offsets)
    counts = np.maximum(n_words - width + 1, n_words > 0)
    starts = span_indices(words.offsets[:-1], counts)
    lengths = np.repeat(n_words, counts)
    values = hashes[starts]
    for step in range(1, width):
        values = np.where(
            step < lengths,
            mix64(values) + hashes.take(starts + step, mode="clip"),
            values,
        )
    return mix64(values), lengths_to_offsets(counts)


def deduplicate_row_values(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's distinct values in ascending order, with updated row offsets."""
    values = values.copy()
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    return values[is_first[:-1]], lengths_to_offsets(is_first[:-1])[offsets]


def minhash_signatures(
    hashes: np.ndarray, offsets: np.ndarray, n_permutations: int
) -> np.ndarray:
    """Compute each row's MinHash signature using fixed permutations. Empty rows get an all-zero signature."""
    multipliers = (
        mix64(np.arange(1, n_permutations + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    nonempty = np.diff(offsets) > 0
    odd_hashes = hashes.astype(np.uint32) | 1
    starts = offsets[:-1][nonempty]
    permuted = np.empty_like(odd_hashes)
    signatures = np.zeros((n_permutations, len(nonempty)), np.uint32)
    for row, multiplier in zip(signatures, multipliers):
        row[nonempty] = np.minimum.reduceat(
            np.multiply(odd_hashes, multiplier, out=permuted), starts
        )
    return np.ascontiguousarray(signatures.T)
