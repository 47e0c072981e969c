"""Parsing and validation of SentencePiece model files."""

from collections.abc import Iterator
from typing import NamedTuple

from sentencepiece import SentencePieceProcessor

from creditloom.errors import InvalidSettingError

SPACE_MARK = "\u2581"

# Protobuf field numbers and enum values for settings that the SentencePiece API does not expose.
_PIECES, _TRAINER, _NORMALISER = 1, 2, 3
_PIECE_TYPE, _USER_DEFINED, _UNUSED = 3, 4, 5
_MODEL_TYPE = 3
_UNIGRAM = 1
_BPE = 2
_SPACE_AS_SUFFIX = 24
_CHARACTER_MAP = 2
_ADDS_PREFIX = 3
_SQUEEZES_BLANKS = 4
_MARKS_SPACES = 5


class PieceModel(NamedTuple):
    """A parsed model: non-special ``pieces`` by id, plus ``scores`` and decoded bytes (``surfaces``) for all ids."""

    pieces: dict[int, str]
    scores: list[float]
    surfaces: list[bytes]
    byte_ids: list[int]
    is_bpe: bool
    adds_prefix: bool
    squeezes_blanks: bool

    @classmethod
    def parse(cls, model_proto: bytes) -> "PieceModel":
        """Parse a BPE or unigram model with byte fallback, rejecting models this package would encode differently."""
        processor = SentencePieceProcessor(model_proto=model_proto)
        fields = list(_parse_fields(model_proto))
        trainer, normaliser = (
            dict(_parse_fields(dict(fields).get(spec, b"")))
            for spec in (_TRAINER, _NORMALISER)
        )
        piece_types = {
            dict(_parse_fields(piece)).get(_PIECE_TYPE)
            for number, piece in fields
            if number == _PIECES
        }
        ids = range(processor.vocab_size())
        byte_ids = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        special_ids = {
            *byte_ids,
            processor.unk_id(),
            *filter(processor.is_control, ids),
        }
        pieces = {
            piece_id: processor.id_to_piece(piece_id)
            for piece_id in ids
            if piece_id not in special_ids
        }
        unsupported = {
            "is neither BPE nor unigram": trainer.get(_MODEL_TYPE, _UNIGRAM)
            not in (_UNIGRAM, _BPE),
            "has no byte fallback": not all(map(processor.is_byte, byte_ids)),
            "rewrites characters": normaliser.get(_CHARACTER_MAP),
            "has user-defined or unused pieces": piece_types & {_USER_DEFINED, _UNUSED},
            "marks the ends of words": trainer.get(_SPACE_AS_SUFFIX),
            "has no mark for spaces": not normaliser.get(_MARKS_SPACES, True)
            or SPACE_MARK not in pieces.values(),
        }
        if reasons := [reason for reason, applies in unsupported.items() if applies]:
            raise InvalidSettingError(
                f"this SentencePiece model is not supported: it {' and '.join(reasons)}"
            )
        surfaces = {
            piece_id: text.replace(SPACE_MARK, " ").encode()
            for piece_id, text in pieces.items()
        }
        surfaces |= {piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_ids)}
        surfaces[processor.unk_id()] = processor.decode([processor.unk_id()]).encode()
        return cls(
            pieces,
            scores=[processor.get_score(piece_id) for piece_id in ids],
            surfaces=[surfaces.get(piece_id, b"") for piece_id in ids],
            byte_ids=byte_ids,
            is_bpe=trainer.get(_MODEL_TYPE) == _BPE,
            adds_prefix=bool(normaliser.get(_ADDS_PREFIX, True)),
            squeezes_blanks=bool(normaliser.get(_SQUEEZES_BLANKS, True)),
        )

    @property
    def splits_before_words(self) -> bool:
        """Whether whitespace markers occur only at the start of pieces."""
        return not any(
            SPACE_MARK in text.lstrip(SPACE_MARK) for text in self.pieces.values()
        )


def _parse_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else ({1: 8, 5: 4}[wire_type], offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield field_number, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    if message[offset] < 0x80:
        return message[offset], offset + 1
    high_bits, end = _read_varint(message, offset + 1)
    return high_bits << 7 | message[offset] & 0x7F, end
