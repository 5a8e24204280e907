"""Parse a SentencePiece model file and convert it to components of the tokenizers library."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from typing import NamedTuple

from tokenizers import Regex, Tokenizer, models, normalizers, pre_tokenizers

from quarterwatt.llm.word_cache import SPACE_MARKER

# Protobuf field numbers for the model and its three nested message types.
_PIECE, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_ALGORITHM = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_MARK_SPACES = 5

_VARINT, _DELIMITED = 0, 2
_FIXED_SIZES = {1: 8, 5: 4}


class Algorithm(IntEnum):
    """The tokenization algorithm of a model."""

    UNIGRAM = 1
    BPE = 2
    WORD = 3
    CHARACTER = 4


class PieceType(IntEnum):
    """The type of a vocabulary entry."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Piece(NamedTuple):
    """A vocabulary entry, whose id is its index in the vocabulary."""

    text: str
    score: float
    kind: PieceType


@dataclass(frozen=True)
class PieceModel:
    """The vocabulary and the encoding and decoding settings of a SentencePiece model."""

    pieces: list[Piece]
    algorithm: Algorithm
    byte_fallback: bool
    unknown_surface: bytes
    character_map: bytes
    dummy_prefix: bool
    squeeze_spaces: bool

    @classmethod
    def parse(cls, model_proto: bytes) -> "PieceModel":
        """Parse a serialized model. Raises ``ValueError`` if it cannot be converted exactly."""
        pieces, specs = [], {}
        for field_number, value in _fields(model_proto):
            if field_number == _PIECE:
                piece = dict(_fields(value))
                (score,) = struct.unpack("<f", piece.get(_SCORE, bytes(4)))
                kind = PieceType(piece.get(_KIND, PieceType.NORMAL))
                pieces.append(Piece(piece[_TEXT].decode(), score, kind))
            elif field_number in (_TRAINER, _NORMALIZER):
                specs[field_number] = dict(_fields(value))
        trainer_spec = specs.get(_TRAINER, {})
        normalizer_spec = specs.get(_NORMALIZER, {})

        algorithm = Algorithm(trainer_spec.get(_ALGORITHM, Algorithm.UNIGRAM))
        if algorithm not in (Algorithm.UNIGRAM, Algorithm.BPE):
            raise ValueError(f"{algorithm.name} models are not supported")
        if trainer_spec.get(_SPACE_AS_SUFFIX) or not normalizer_spec.get(
            _MARK_SPACES, True
        ):
            raise ValueError(
                "only models that mark the space before a word are supported"
            )
        if any(piece.kind == PieceType.USER_DEFINED for piece in pieces):
            raise ValueError("models with user-defined symbols are not supported")
        return cls(
            pieces,
            algorithm,
            byte_fallback=bool(trainer_spec.get(_BYTE_FALLBACK)),
            unknown_surface=trainer_spec.get(_UNKNOWN_SURFACE, " ⁇ ".encode()),
            character_map=normalizer_spec.get(_CHARACTER_MAP, b""),
            dummy_prefix=bool(normalizer_spec.get(_DUMMY_PREFIX, True)),
            squeeze_spaces=bool(normalizer_spec.get(_SQUEEZE_SPACES, True)),
        )

    @property
    def pieces_span_words(self) -> bool:
        """Whether any piece crosses a word boundary, so words cannot be encoded independently."""
        return any(
            SPACE_MARKER in piece.text.lstrip(SPACE_MARKER) for piece in self.pieces
        )

    def normalizer(self) -> normalizers.Normalizer:
        """Build the normalizer applied to the full text before tokenization."""
        steps = (
            [normalizers.Precompiled(self.character_map)] if self.character_map else []
        )
        if self.squeeze_spaces:
            steps.append(
                normalizers.Replace(Regex(rf"\A +|(?<= ) +|[ {SPACE_MARKER}]+\z"), "")
            )
        if self.dummy_prefix:
            steps.append(normalizers.Prepend(" "))
        return normalizers.Sequence(steps)

    def tokenizer(self) -> Tokenizer:
        """Build a tokenizer for normalized text that replaces spaces with markers before encoding."""
        tokenizer = Tokenizer(
            self._bpe() if self.algorithm == Algorithm.BPE else self._unigram()
        )
        tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(
            SPACE_MARKER, "never", split=False
        )
        return tokenizer

    def surface(self, piece: Piece) -> bytes:
        """Return the bytes that a piece decodes to."""
        match piece.kind:
            case PieceType.CONTROL:
                return b""
            case PieceType.UNKNOWN:
                return self.unknown_surface
            case PieceType.BYTE:
                return bytes([int(piece.text.strip("<>"), 16)])
        return piece.text.replace(SPACE_MARKER, " ").encode()

    @property
    def unknown_id(self) -> int:
        """The id used for out-of-vocabulary text."""
        return [piece.kind for piece in self.pieces].index(PieceType.UNKNOWN)

    def _unigram(self) -> models.Unigram:
        # The tokenizers library matches every vocabulary entry against the text, so prefix reserved
        # entries with a space, which pre-tokenized text never contains. Byte entries must keep their
        # names, so score them lower than any tokenization of the literal name.
        min_score = min(piece.score for piece in self.pieces)

        def to_vocab_entry(piece: Piece) -> tuple[str, float]:
            if piece.kind == PieceType.BYTE:
                return piece.text, len(piece.text) * min_score - 1
            return (
                (piece.text, piece.score)
                if piece.kind == PieceType.NORMAL
                else (f" {piece.text}", 0)
            )

        return models.Unigram(
            list(map(to_vocab_entry, self.pieces)), self.unknown_id, self.byte_fallback
        )

    def _bpe(self) -> models.BPE:
        # The model stores no merges, so merge any two pieces that form a third, highest score first.
        # Ties go to the leftmost pair, which is the one with the longer left piece.
        scores = {
            piece.text: piece.score
            for piece in self.pieces
            if piece.kind == PieceType.NORMAL
        }
        merges = [
            (text[:split], text[split:])
            for text in scores
            for split in range(1, len(text))
            if text[:split] in scores and text[split:] in scores
        ]
        merges.sort(key=lambda pair: (-scores["".join(pair)], -len(pair[0])))
        return models.BPE(
            {piece.text: piece_id for piece_id, piece in enumerate(self.pieces)},
            merges,
            cache_capacity=0,
            unk_token=self.pieces[self.unknown_id].text,
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
        )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    position = 0
    while position < len(message):
        tag, position = _read_varint(message, position)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == _VARINT:
            value, position = _read_varint(message, position)
        else:
            size = _FIXED_SIZES.get(wire_type)
            if wire_type == _DELIMITED:
                size, position = _read_varint(message, position)
            if size is None or position + size > len(message):
                raise ValueError("the model file is damaged")
            value = message[position : position + size]
            position = position + size
        yield field_number, value


def _read_varint(message: bytes, start: int) -> tuple[int, int]:
    value = 0
    for position in range(start, len(message)):
        value |= (message[position] & 0x7F) << 7 * (position - start)
        if message[position] < 0x80:
            return value, position + 1
    raise ValueError("the model file is damaged")
