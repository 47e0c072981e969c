"""Word-level token caching for tokenizers whose tokens never cross the start of a word."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from creditloom.llm.arrays import from_strings, to_lists, to_strings

Encoder = Callable[[pa.Array], pa.ListArray]

_CACHE_BYTES = 32 << 20


class WordCache:
    """Encoder that caches the token ids of each distinct word. The cache is cleared when it exceeds 32 MB."""

    def __init__(self, encode_words: Encoder) -> None:
        self._encode_words = encode_words
        self._forget()

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each text."""
        data, text_offsets = from_strings(texts)
        word_offsets = find_word_boundaries(data, text_offsets)
        words = to_strings(data, word_offsets).dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        return to_lists(
            ids.values,
            ids.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)],
        )

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        positions = pc.index_in(self._known["word"], words)
        hits = positions.drop_null().to_numpy()
        misses = np.delete(np.arange(len(words)), hits)
        new_entries = pa.table(
            [words.take(misses), self._encode_words(words.take(misses))],
            schema=self._known.schema,
        )
        ids = pa.concat_arrays(
            [
                *self._known["ids"].filter(positions.is_valid()).chunks,
                *new_entries["ids"].chunks,
            ]
        )
        self._known = pa.concat_tables([self._known, new_entries])
        if self._known.nbytes > _CACHE_BYTES:
            self._forget()
        return ids.take(np.argsort(np.append(hits, misses)))

    def _forget(self) -> None:
        self._known = pa.schema(
            {"word": pa.string(), "ids": pa.list_(pa.int32())}
        ).empty_table()


def find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of text boundaries and of spaces that follow a known non-whitespace character.

    The check is conservative: Unicode whitespace and the SentencePiece space marker are either ASCII or have the
    UTF-8 lead byte C2, E1, E2 or E3.
    """
    spaces = np.flatnonzero(data == ord(" "))
    prev1, prev2, prev3 = (data.take(spaces - lag, mode="clip") for lag in (1, 2, 3))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces] = (
        (prev1 > ord(" ")) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
