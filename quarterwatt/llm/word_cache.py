"""Encode texts with the ``tokenizers`` library, caching the token ids of each distinct word."""

import os
import sys
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache, cached_property
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from quarterwatt.llm.tasks import list_array
from quarterwatt.llm.words import prefix_sums

# Every call rehashes the cached words, so slices must be large to amortize the cost.
ENCODING_SLICE_BYTES = 4 * 1024 * 1024
SPACE_MARKER = "▁"
_MAX_CACHE_BYTES = 24 * 1024 * 1024
_WORDS_PER_SEQUENCE = 256
_SEQUENCES_PER_CALL = 32


def read_tokenizer_file(path: str | None, default_name: str) -> bytes:
    """Read the file at ``path``, which defaults to ``default_name`` in ``$TOKENIZER_DIR``."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], default_name)).read_bytes()


def set_num_threads(num_threads: int) -> None:
    """Limit the ``tokenizers`` thread pool, which otherwise uses every core in every worker.

    The size is fixed once a process has used the pool.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = str(num_threads > 1).lower()
    os.environ["RAYON_NUM_THREADS"] = str(max(num_threads, 2))


def encode_each(tokenizer: Tokenizer, words: pa.Array) -> pa.ListArray:
    """Encode each string independently, in batches that ``tokenizers`` can run in parallel."""
    ids = [np.empty(0, np.int32)]
    lengths = [np.empty(0, np.int64)]
    step = _WORDS_PER_SEQUENCE * _SEQUENCES_PER_CALL
    for start in range(0, len(words), step):
        sequences = list(
            batched(words[start : start + step].to_pylist(), _WORDS_PER_SEQUENCE)
        )
        results = tokenizer.encode_batch(
            sequences, is_pretokenized=True, add_special_tokens=False
        )
        for sequence, result in zip(sequences, results):
            ids.append(np.array(result.ids, np.int32))
            lengths.append(
                np.bincount(np.array(result.word_ids, int), minlength=len(sequence))
            )
    return list_array(prefix_sums(np.concatenate(lengths)), np.concatenate(ids))


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before every space that follows a non-whitespace character, without copying.

    Returns the words, with all whitespace preserved, and each text's offsets into the word array.
    """
    texts = texts.cast(pa.string())
    _, offsets, content = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = np.frombuffer(content, np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]

    is_boundary = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[2:] == ord(" ")) + 2
    is_boundary[spaces] = ~_build_whitespace_suffix_table()[
        data[spaces - 2], data[spaces - 1]
    ]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return words, np.searchsorted(boundaries, offsets)


def concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets."""
    return list_array(lists.offsets.to_numpy()[offsets], lists.values)


class WordCache:
    """Applies a function once per distinct word, caching results up to about ``limit`` bytes."""

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], limit: int = _MAX_CACHE_BYTES
    ):
        self._compute = compute
        self._limit = limit
        self._words = pa.array([], pa.string())
        self._results = compute(self._words)

    def __call__(self, words: pa.Array) -> pa.Array:
        # Dictionary encoding preserves first-seen order, so cached words keep their indices.
        num_cached = len(self._words)
        encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        results = pa.concat_arrays(
            [self._results, self._compute(encoded.dictionary[num_cached:])]
        )

        # Frequent words tend to appear early, so evict the newest entries first.
        size_bytes = encoded.dictionary.nbytes + results.nbytes
        num_retained = len(results) * self._limit // max(size_bytes, self._limit)
        self._words, self._results = (
            encoded.dictionary[:num_retained],
            results[:num_retained],
        )
        return results.take(encoded.indices[num_cached:])


@dataclass(frozen=True)
class TextEncoder:
    """A tokenizer defined in the ``tokenizers`` JSON format and built once per worker.

    With ``plain_specials``, special token strings in the input are encoded as ordinary text.
    """

    definition: bytes
    plain_specials: bool = False

    @classmethod
    def load(
        cls, path: str | None = None, plain_specials: bool = False
    ) -> "TextEncoder":
        """Load a tokenizer file, defaulting to the byte-level BPE in ``$TOKENIZER_DIR``."""
        return cls(read_tokenizer_file(path, "byte_bpe_50k.json"), plain_specials)

    def vocabulary_size(self) -> int:
        """Return the maximum token id plus one."""
        return max(Tokenizer.from_buffer(self.definition).get_vocab().values()) + 1

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each full text exactly as ``tokenizers`` would, without adding special tokens."""
        if not self._encodes_words_alone:
            return encode_each(self._tokenizer, texts)
        words, offsets = split_words(texts)
        return concat_lists(self._cache(words), offsets)

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids to text, keeping special tokens."""
        return self._tokenizer.decode(ids.tolist(), skip_special_tokens=False)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        set_num_threads(1)
        tokenizer = Tokenizer.from_buffer(self.definition)
        tokenizer.encode_special_tokens = self.plain_specials
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _cache(self) -> WordCache:
        tokenizer = self._tokenizer
        return WordCache(lambda words: encode_each(tokenizer, words))

    @cached_property
    def _encodes_words_alone(self) -> bool:
        """Whether the tokenizer splits at every ``split_words`` boundary, as byte-level ones do."""
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        return (
            self._tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and not any(token.rstrip or " " in token.content for token in added_tokens)
        )


@cache
def _build_whitespace_suffix_table() -> np.ndarray:
    """Build a lookup table of the byte pairs that can end whitespace or the space marker."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    table = np.zeros((256, 256), bool)
    for char in [
        *map(chr, code_points[np.strings.isspace(code_points.view("U1"))]),
        SPACE_MARKER,
    ]:
        *leading_bytes, last_byte = char.encode()
        table[leading_bytes[-1] if leading_bytes else slice(None), last_byte] = True
    return table
