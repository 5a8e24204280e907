"""Find exact n-gram matches over hashed words in batches of texts."""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np

_PREFILTER_BITS = 22


class NgramIndex:
    """An inverted index from n-gram hashes to their source ids and word positions."""

    def __init__(self) -> None:
        self._widths: set[int] = set()
        self._places: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self._sieve = np.zeros(2**_PREFILTER_BITS, bool)

    def add(self, source_id: int, word_hashes: list[int], ngram_size: int) -> None:
        """Index every n-gram of length ``ngram_size`` in ``word_hashes``."""
        keys = _hash_ngrams(np.array(word_hashes, np.uint64), ngram_size)
        self._widths.add(ngram_size)
        self._sieve[keys >> (64 - _PREFILTER_BITS)] = True
        for source_position, key in enumerate(keys.tolist()):
            self._places[key].append((source_id, source_position))

    def find(self, word_hashes: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Yield each match's start in ``word_hashes``, source id and position in the source."""
        for ngram_size in sorted(self._widths):
            keys = _hash_ngrams(word_hashes, ngram_size)
            candidates = np.flatnonzero(self._sieve[keys >> (64 - _PREFILTER_BITS)])
            for start, key in zip(candidates.tolist(), keys[candidates].tolist()):
                for source_id, source_position in self._places.get(key, ()):
                    yield start, source_id, source_position


def longest_prefix_match(
    pattern: list[int], words: list[int], start: int | None = None
) -> int:
    """Return the length of the longest prefix of ``pattern`` found contiguously in ``words``.

    If ``start`` is given, the match must begin at that position.
    """
    positions = range(len(words)) if start is None else [start]
    for match_length, word in enumerate(pattern):
        positions = [
            pos + 1 for pos in positions if pos < len(words) and words[pos] == word
        ]
        if not positions:
            return match_length
    return len(pattern)


def _hash_ngrams(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    keys = np.zeros(max(len(word_hashes) - ngram_size + 1, 0), np.uint64)
    for offset in range(ngram_size):
        keys *= np.uint64(0x9E3779B97F4A7C15)
        keys += word_hashes[offset : offset + len(keys)]
    return keys
