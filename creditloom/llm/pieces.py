"""SentencePiece encoding and decoding. Neither requires a shuffle."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.llm.arrays import lengths_to_offsets, to_lists
from creditloom.llm.piece_model import SPACE_MARK, PieceModel
from creditloom.llm.tasks import (
    Batches,
    cache_per_worker,
    slice_batches,
    text_or_empty,
    select_texts,
    read_tokenizer_file,
)
from creditloom.llm.transducer import Transducer
from creditloom.llm.word_cache import WordCache


class SentencePieceTokenizer:
    """Tokenizer loaded from a SentencePiece model file. Token ids match the SentencePiece library."""

    def __init__(self, spark: SparkSession, model_file: str) -> None:
        model = PieceModel.parse(read_tokenizer_file(model_file))
        self._codec = cache_per_worker(
            spark, tuple(model), lambda fields: _Codec(PieceModel(*fields))
        )

    def encode(self, text: Column | str) -> Column:
        """Encode text to token ids without truncation or BOS/EOS ids. Null or empty text yields an empty array."""
        get_codec = self._codec

        @F.arrow_udf("array<int>")
        def encode_pieces(texts: pa.Array) -> pa.Array:
            batches = slice_batches(iter([pa.record_batch({"text": texts})]))
            return pa.concat_arrays(
                [get_codec().encode(batch["text"]) for batch in batches]
            )

        return encode_pieces(text_or_empty(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids, restoring the original text unless it contained the whitespace marker U+2581.

        Control, null and out-of-vocabulary ids are skipped, and a null array decodes to an empty string.
        Fallback bytes that are not valid UTF-8 are replaced with U+FFFD.
        """
        get_codec = self._codec

        @F.arrow_udf("binary")
        def decode_pieces(rows: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    get_codec().decode(rows.slice(start, 256))
                    for start in range(0, len(rows), 256)
                ]
            )

        return F.make_valid_utf8(decode_pieces(ids).cast("string"))

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``n_tokens``, ``ids``, and whether the ids decode to its text (``restored``).

        Encoding and decoding run in one pass. Rows are encoded independently, even with a null or duplicate ``doc_id``.
        """
        get_codec = self._codec

        def round_trip_batches(batches: Batches) -> Batches:
            for batch in slice_batches(batches):
                ids = get_codec().encode(batch["text"])
                restored = pc.equal(
                    get_codec().decode(ids), batch["text"].cast(pa.binary())
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "n_tokens": ids.value_lengths(),
                        "ids": ids,
                        "restored": restored,
                    }
                )

        schema = "doc_id bigint, n_tokens int, ids array<int>, restored boolean"
        return select_texts(docs).mapInArrow(round_trip_batches, schema)


class _Codec:
    """Wraps transducer encoding and its inverse with the model's whitespace normalisation rules."""

    def __init__(self, model: PieceModel) -> None:
        self._adds_prefix = model.adds_prefix
        self._squeezes_blanks = model.squeezes_blanks
        encode = Transducer(model).encode
        self._encode = WordCache(encode) if model.splits_before_words else encode
        # Store each surface form twice: unchanged, and without the dummy prefix space for the start of a text.
        prefixed = {
            piece
            for piece, text in model.pieces.items()
            if text.startswith(SPACE_MARK) and model.adds_prefix
        }
        initial_surfaces = [
            surface[piece in prefixed :] for piece, surface in enumerate(model.surfaces)
        ]
        self._surfaces = pa.array([*model.surfaces, *initial_surfaces], pa.binary())
        self._is_visible = np.array(
            [bool(surface) for surface in model.surfaces] + [False]
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if self._squeezes_blanks:
            texts = pc.ascii_trim(pc.replace_substring_regex(texts, "  +", " "), " ")
        if self._adds_prefix:
            texts = pc.if_else(
                pc.equal(texts, ""), texts, pc.utf8_replace_slice(texts, 0, 0, " ")
            )
        return self._encode(texts)

    def decode(self, rows: pa.Array) -> pa.Array:
        vocab_size = len(self._is_visible) - 1
        ids = rows.flatten().fill_null(vocab_size).to_numpy()
        is_visible = self._is_visible[
            np.where((ids >= 0) & (ids < vocab_size), ids, vocab_size)
        ]
        offsets = lengths_to_offsets(is_visible)[
            lengths_to_offsets(rows.value_lengths().fill_null(0).to_numpy())
        ]
        ids = ids[is_visible].astype(np.int32)
        ids[offsets[:-1][np.diff(offsets) > 0]] += vocab_size
        return pc.binary_join(to_lists(self._surfaces.take(ids), offsets), b"")
