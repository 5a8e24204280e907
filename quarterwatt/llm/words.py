"""Vectorized tokenization and word hashing that avoids creating a Python object per word."""

import sys
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_ASCII_WHITESPACE = [0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20]
_SURROGATES = slice(0xD800, 0xE000)
_UNSPACED_SCRIPTS = [
    (0x0E00, 0x0F00),  # Thai and Lao
    (0x1000, 0x10A0),  # Myanmar
    (0x1780, 0x1800),  # Khmer
    (0x1950, 0x1AB0),  # Tai scripts and Buginese
    (0x3000, 0x3130),  # Kana and Bopomofo
    (0x31A0, 0xA4D0),  # Han and Yi
    (0xF900, 0xFB00),  # CJK compatibility ideographs
    (0xFF66, 0xFFA0),  # Half-width kana
    (0x20000, 0x40000),  # Supplementary CJK ideographs
]


@cache
def non_blanks() -> np.ndarray:
    """Return an alphabet of all characters except ASCII whitespace, lowercasing only A-Z.

    An alphabet is a lookup table from code point to character code, where 0 marks a separator.
    """
    codes = np.arange(1, sys.maxunicode + 2, dtype=np.uint32)
    codes[ord("A") : ord("Z") + 1] += ord("a") - ord("A")
    codes[_ASCII_WHITESPACE] = 0
    return codes


@cache
def letters() -> np.ndarray:
    """Return an alphabet of all Unicode letters, mapped to lowercase."""
    codes = _build_lowercase_table()
    return codes * np.strings.isalpha(codes.view("U1"))


@cache
def letters_and_digits() -> np.ndarray:
    """Return an alphabet of all Unicode alphanumeric characters, mapped to lowercase."""
    codes = _build_lowercase_table()
    return codes * np.strings.isalnum(codes.view("U1"))


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts, stored as offsets into a flat array of character codes.

    ``codes`` holds the concatenated texts, each followed by a separator. Text ``t`` begins at
    ``text_starts[t]`` and contains words ``bounds[t]`` to ``bounds[t + 1]`` (exclusive).
    """

    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, alphabet: np.ndarray) -> "Words":
        """Tokenize texts into runs of characters from ``alphabet``. Texts must not be null."""
        strings = texts.to_pylist()
        codes = alphabet.take(code_points("\n".join([*strings, ""])))
        boundaries = np.flatnonzero(np.diff(codes != 0, prepend=False))
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        text_starts = prefix_sums([len(string) + 1 for string in strings])
        return cls(
            codes, starts, ends, text_starts, np.searchsorted(starts, text_starts)
        )

    @property
    def per_text(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def split_unspaced(self) -> "Words":
        """Split unspaced scripts into single-character words. ``codes`` must hold code points."""
        candidate_idx = np.flatnonzero(self.codes >= _UNSPACED_SCRIPTS[0][0])
        unspaced_idx = candidate_idx[is_unspaced(self.codes[candidate_idx])]
        if not len(unspaced_idx):
            return self
        splits = np.union1d(unspaced_idx, unspaced_idx + 1)
        splits = splits[(self.codes[splits - 1] != 0) & (self.codes[splits] != 0)]
        starts, ends = (
            np.sort(np.append(offsets, splits)) for offsets in (self.starts, self.ends)
        )
        bounds = np.searchsorted(starts, self.text_starts)
        return Words(self.codes, starts, ends, self.text_starts, bounds)

    def hashes(self, prefix_length: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``prefix_length`` characters."""
        if not len(self.starts):
            return np.empty(0, np.uint64)
        # Separators have code 0, so trailing separators do not affect a word's weighted sum.
        span_lengths = np.diff(self.starts, append=len(self.codes))
        weights = mix64(
            np.arange(1, span_lengths.max() + 1, dtype=np.uint64)
        ) | np.uint64(1)
        if prefix_length is not None:
            weights[prefix_length:] = 0
        terms = weights.take(ranks_within(span_lengths))
        terms *= self.codes[self.starts[0] :]
        return mix64(np.add.reduceat(terms, self.starts - self.starts[0]))


def is_unspaced(codepoints: np.ndarray) -> np.ndarray:
    """Return a mask of the code points in scripts written without spaces between words."""
    return np.searchsorted(np.ravel(_UNSPACED_SCRIPTS), codepoints, "right") % 2 == 1


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    mixed = values >> 30
    mixed ^= values
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def prefix_sums(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def ranks_within(lengths: np.ndarray) -> np.ndarray:
    """Return each element's index within its run, e.g. lengths [2, 3] give [0, 1, 0, 1, 2]."""
    starts = prefix_sums(lengths)
    return np.arange(starts[-1]) - np.repeat(starts[:-1], lengths)


def run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(sorted_values), bool)
    is_run_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_run_start)


def code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _build_lowercase_table() -> np.ndarray:
    """Lowercase all code points with Arrow, whose mapping is 1:1 and context-free, unlike Python's."""
    codepoints = np.arange(sys.maxunicode + 1, dtype="<u4")
    codepoints[_SURROGATES] = 0
    return code_points(pc.utf8_lower(codepoints.tobytes().decode("utf-32-le")).as_py())
