"""Text encoding with the Hugging Face tokenizers library."""

import json
import os
from itertools import batched

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from creditloom.llm.arrays import from_strings, lengths_to_offsets, to_lists, to_strings
from creditloom.llm.word_cache import Encoder, WordCache, find_word_boundaries

_ENCODE_BATCH_SIZE = 256
_WORDS_PER_LINE = 64


def load_encoder(definition: bytes) -> Encoder:
    """Load an encoder that maps texts to token ids without truncation or padding.

    No special tokens are added, and special token strings within a text are encoded as ordinary text.
    """
    # Spark already runs one task per core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: pa.Array) -> pa.ListArray:
        ids = []
        for batch in batched(texts.to_numpy(zero_copy_only=False), _ENCODE_BATCH_SIZE):
            ids += [
                encoding.ids
                for encoding in tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
        return pa.array(ids, pa.list_(pa.int32()))

    if not _is_plain_byte_level(json.loads(definition)):
        return encode
    token_lengths = np.array(
        [
            len(tokenizer.id_to_token(token) or "")
            for token in range(tokenizer.get_vocab_size())
        ]
    )

    def encode_words(words: pa.Array) -> pa.ListArray:
        """Encode words joined into lines to amortize call overhead, then split the ids by word using token lengths."""
        data, offsets = from_strings(words)
        is_line_boundary = ~np.isin(
            offsets, find_word_boundaries(data, offsets[:0]), kind="table"
        )
        is_line_boundary[::_WORDS_PER_LINE] = True
        ids = encode(to_strings(data, offsets[is_line_boundary])).values
        return to_lists(
            ids,
            np.searchsorted(lengths_to_offsets(token_lengths[ids.to_numpy()]), offsets),
        )

    return WordCache(encode_words)


def _is_plain_byte_level(config: dict) -> bool:
    """Check for a lossless byte-level BPE tokenizer whose tokens never span a word and the whitespace after it."""
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}.items()
        <= pre_tokenizer.items()
        and model.get("type") == "BPE"
        and set(ByteLevel.alphabet()) <= model["vocab"].keys()
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and not config.get("normalizer")
        and all(token["special"] for token in config.get("added_tokens", ()))
    )
