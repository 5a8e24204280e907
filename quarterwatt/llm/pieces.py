"""SentencePiece encoding and decoding, with the tokenizers library as the backend."""

import codecs
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.normalizers import Normalizer

from quarterwatt.llm import word_cache
from quarterwatt.llm.piece_model import PieceType, PieceModel
from quarterwatt.llm.tasks import iter_slices, text_or_empty, with_computed_columns
from quarterwatt.llm.words import prefix_sums

DEFAULT_MODEL = "piece_bpe_32k.model"

# A serialized normalizer spec with no character map, dummy prefix or whitespace collapsing.
# Appending it to a model overrides those fields, giving a model for already normalized text.
_NO_NORMALIZER_SPEC = bytes.fromhex("1a06 1200 1800 2000")

# SentencePiece replaces each invalid UTF-8 byte with one U+FFFD.
_DECODE_ERROR_HANDLER = "quarterwatt-replace-each-byte"
codecs.register_error(_DECODE_ERROR_HANDLER, lambda error: ("�", error.start + 1))


def encode_pieces(
    docs: DataFrame,
    model_path: str | None = None,
    column: str = "text",
    num_threads: int = 2,
) -> DataFrame:
    """Add the SentencePiece ids of each full text and two validation flags, without a shuffle.

    - ``piece_ids`` and ``n_pieces``: no BOS or EOS id is added, and control piece strings in the
      input are encoded as ordinary text.
    - ``parity``: whether the sentencepiece library produces the same ids.
    - ``round_trip``: whether the ids decode to the original text. False if normalization is lossy
      or the text contains a literal space marker (U+2581).

    Null or empty text has no ids and passes both checks. Duplicate rows are preserved, and input
    columns with any of the four names are overwritten. ``model_path`` points to a unigram or BPE
    model, by default the one in ``$TOKENIZER_DIR``. Each worker encodes with ``num_threads`` threads.
    """
    codec = PieceCodec.load(model_path, num_threads)
    schema = "piece_ids array<int>, n_pieces int, parity boolean, round_trip boolean"
    return with_computed_columns(
        docs,
        text_or_empty(column),
        schema,
        _encode_batch,
        codec,
        word_cache.ENCODING_SLICE_BYTES,
    )


def decode_pieces(
    df: DataFrame, model_path: str | None = None, column: str = "piece_ids"
) -> DataFrame:
    """Decode the ids in ``column``, adding or replacing ``decoded_text``.

    A null or empty list decodes to an empty string. Control ids are skipped, and null or
    out-of-range ids decode to the model's placeholder for unknown text.
    """
    codec = PieceCodec.load(model_path)
    return with_computed_columns(
        df, F.col(column), "decoded_text string", _decode_batch, codec
    )


@dataclass(frozen=True)
class PieceCodec:
    """A codec backed by a serialized model, from which each worker builds its tokenizer once."""

    content: bytes
    threads: int = 1

    @classmethod
    def load(cls, path: str | None = None, num_threads: int = 1) -> "PieceCodec":
        """Load and validate a model file, so an unsupported model fails before any task starts."""
        model_proto = word_cache.read_tokenizer_file(path, DEFAULT_MODEL)
        PieceModel.parse(model_proto)
        return cls(model_proto, num_threads)

    def encode(self, texts: pa.Array) -> tuple[pa.ListArray, np.ndarray]:
        """Return the ids of each text and whether they match the sentencepiece library.

        Normalization is compared per text, and piece ids once per distinct word.
        """
        strings = texts.to_pylist()
        normalized = [self._normalizer.normalize_str(text) for text in strings]
        normalization_matches = [
            actual.replace(" ", word_cache.SPACE_MARKER)
            == self._original.normalize(text)
            for text, actual in zip(strings, normalized)
        ]
        words = pa.array(normalized, pa.string())
        bounds = np.arange(len(texts) + 1)
        if not self._pieces_span_words:
            words, bounds = word_cache.split_words(words)
        ids, is_mismatch = self._cache(words).flatten()
        mismatch_counts = np.diff(
            prefix_sums(is_mismatch.to_numpy(zero_copy_only=False))[bounds]
        )
        return (
            word_cache.concat_lists(ids, bounds),
            (mismatch_counts == 0) & normalization_matches,
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of ids to a string."""
        bounds = prefix_sums(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown_id)
        surfaces = self._surfaces.take(ids)
        _, offsets, data = surfaces.buffers()
        offsets, data = np.frombuffer(offsets, np.int32), memoryview(data)
        texts = [
            data[
                offsets[start] + self._leading_markers(ids[start:stop]) : offsets[stop]
            ]
            for start, stop in zip(bounds, bounds[1:])
        ]
        return pa.array(
            [str(text, "utf-8", _DECODE_ERROR_HANDLER) for text in texts], pa.string()
        )

    def _leading_markers(self, ids: np.ndarray) -> int:
        """Count the leading spaces to strip from decoded text, based on the normalizer settings."""
        model, num_markers = self._model, 0
        if not (model.dummy_prefix or model.squeeze_spaces):
            return 0
        for piece in (model.pieces[piece_id] for piece_id in ids):
            if piece.kind != PieceType.CONTROL:
                num_markers += piece.text.startswith(word_cache.SPACE_MARKER)
                if piece.text != word_cache.SPACE_MARKER or not model.squeeze_spaces:
                    break
        return num_markers

    @cached_property
    def _model(self) -> PieceModel:
        return PieceModel.parse(self.content)

    @cached_property
    def _pieces_span_words(self) -> bool:
        return self._model.pieces_span_words

    @cached_property
    def _unknown_id(self) -> int:
        return self._model.unknown_id

    @cached_property
    def _normalizer(self) -> Normalizer:
        return self._model.normalizer()

    @cached_property
    def _surfaces(self) -> pa.Array:
        return pa.array(map(self._model.surface, self._model.pieces), pa.binary())

    @cached_property
    def _original(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.content)

    @cached_property
    def _cache(self) -> word_cache.WordCache:
        word_cache.set_num_threads(self.threads)
        tokenizer = self._model.tokenizer()
        reference = SentencePieceProcessor(
            model_proto=self.content + _NO_NORMALIZER_SPEC
        )
        return word_cache.WordCache(
            lambda words: _encode_and_compare(tokenizer, reference, words)
        )


def _encode_and_compare(
    tokenizer: Tokenizer, reference: SentencePieceProcessor, words: pa.Array
) -> pa.StructArray:
    ids = word_cache.encode_each(tokenizer, words)
    is_mismatch = np.zeros(len(words), bool)
    for chunk in iter_slices(words):
        expected_ids = reference.encode(words[chunk].to_pylist(), num_threads=1)
        if not ids[chunk].equals(pa.array(expected_ids, ids.type)):
            is_mismatch[chunk] = [
                actual != expected
                for actual, expected in zip(ids[chunk].tolist(), expected_ids)
            ]
    return pa.StructArray.from_arrays([ids, is_mismatch], ["ids", "differs"])


def _encode_batch(codec: PieceCodec, texts: pa.Array) -> list:
    ids, parity = codec.encode(texts)
    round_trip_flags = [
        pc.equal(codec.decode(ids[chunk]), texts[chunk]) for chunk in iter_slices(texts)
    ]
    return [ids, pc.list_value_length(ids), parity, pa.concat_arrays(round_trip_flags)]


def _decode_batch(codec: PieceCodec, ids: pa.ListArray) -> list:
    return [codec.decode(ids)]
