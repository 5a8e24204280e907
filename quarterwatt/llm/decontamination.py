"""Detect verbatim or paraphrased benchmark items in training documents.

Every document passage is compared with the benchmark passages by cosine similarity in a latent
semantic space. Only the few candidates above the threshold are verified by word-level alignment.
Verbatim excerpts and short items are found by n-gram hash lookup, regardless of their similarity.
"""

import logging
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterwatt.functions.frames import union_by_name
from quarterwatt.llm import latent
from quarterwatt.llm.lineage import stored
from quarterwatt.llm.tasks import text_or_empty, with_computed_columns
from quarterwatt.llm.word_runs import NgramIndex, longest_prefix_match
from quarterwatt.llm.words import is_unspaced

_MATCHES_SCHEMA = """array<struct<
    item_id long, cosine double, overlap double, has_answer boolean, start long, end long>>"""
_MATCH_TYPES = [
    pa.int64(),
    pa.float64(),
    pa.float64(),
    pa.bool_(),
    pa.int64(),
    pa.int64(),
]
_COSINES_PER_BATCH = 2**21
_LOW_NORM_THRESHOLD = 0.5

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DecontaminationConfig:
    """Settings for candidate retrieval and leak verification.

    Overlap is the longest common subsequence of an item's words and a window 1.5 times its length,
    as a fraction of the item's word count. A leak requires either ``min_overlap``, or
    ``min_overlap_with_answer`` plus the verbatim answer nearby. If an item has no ``answer``, its
    last ``answer_words`` words are used instead.

    An item shorter than ``min_item_words`` must match exactly, with its answer nearby. If it is
    still that short including its answer, it could match by chance, so it is counted but skipped.

    An excerpt is a leak regardless of item length. It needs either ``min_overlap`` with one of the
    item's passages, or ``excerpt_words`` consecutive words copied from the item with at most one
    gap, such as where its inner lines were removed.

    Scripts without spaces are compared by character. Two such characters count as one word when
    measuring an excerpt and when deciding whether an item is long enough for paraphrase matching.

    The latent space is fitted on the benchmark and all document passages, with both sides weighted
    equally. A benchmark larger than ``block_bytes`` is searched in blocks of that size.
    """

    passage_words: int = 32
    rank: int = 256
    min_cosine: float = 0.3
    min_overlap: float = 0.7
    min_overlap_with_answer: float = 0.5
    answer_words: int = 4
    min_item_words: int = 8
    block_bytes: int = 512 * 1024
    excerpt_words: int = 13


class Match(NamedTuple):
    """An item's best match in a text; ``start`` and ``end`` are zero-based code point offsets.

    For excerpts, the span and overlap refer to the longest one found. ``cosine`` is null if the
    match came from an exact n-gram lookup.
    """

    item_id: int | None
    cosine: float | None
    overlap: float
    has_answer: bool
    start: int
    end: int


class _BenchmarkItem(NamedTuple):
    item_id: int | None
    words: list[int]
    answer: list[int]
    is_short: bool
    is_searched: bool
    least_excerpt: int


class _Leak(NamedTuple):
    overlap: float
    has_answer: bool
    start: int
    end: int


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationConfig = DecontaminationConfig(),
    column: str = "text",
) -> DataFrame:
    """Add or replace the ``leaks`` (one ``Match`` per item found) and ``contaminated`` columns.

    ``benchmark`` has ``item_id``, ``text`` and optionally ``answer``. Words are runs of letters
    and digits, and matching ignores case, punctuation and layout. Documents are shuffled once if
    the benchmark spans multiple blocks, and otherwise not at all.

    Null or empty texts produce no leaks, nor does an empty benchmark. Items without text are
    ignored, duplicate items count once, and a null ``item_id`` is reported as null. Duplicate
    documents are preserved. A warning is logged with the number of items that are too short to
    search for.
    """
    answer = "answer" if "answer" in benchmark.columns else F.lit("")
    items = benchmark.select(
        F.col("item_id").cast("long"),
        text_or_empty("text").alias("text"),
        text_or_empty(answer).alias("answer"),
    ).filter(F.col("text") != "")
    (total_bytes,) = items.agg(
        F.sum(F.octet_length("text") + F.octet_length("answer"))
    ).first()
    num_blocks = math.ceil((total_bytes or 1) / settings.block_bytes)
    texts = docs.select(text_or_empty(column).alias("text"))
    frequencies, num_passages = latent.passage_frequencies(
        texts, settings.passage_words
    )

    # Wrap the input in a struct so its column names cannot collide with the working columns.
    rows = docs.select(
        F.struct("*").alias("row"), F.array().cast(_MATCHES_SCHEMA).alias("leaks")
    )
    text_col = text_or_empty(F.col("row")[column])
    skipped_counts = []

    def search_block(block_id: int) -> DataFrame:
        block_items = (
            items.filter(F.pmod(F.xxhash64("*"), F.lit(num_blocks)) == block_id)
            .distinct()
            .toArrow()
        )
        index = BenchmarkIndex.fit(
            block_items, texts, frequencies, num_passages, settings
        )
        skipped_counts.append(sum(not item.is_searched for item in index.items))
        if skipped_counts[-1] == len(index.items):
            return rows
        return with_computed_columns(
            rows, text_col, f"leaks {_MATCHES_SCHEMA}", _find_matches, index
        )

    results = (
        search_block(0)
        if num_blocks == 1
        else _merge_search_results(rows, map(search_block, range(num_blocks)), text_col)
    )
    if any(skipped_counts):
        _log.warning("Benchmark items too short to search for: %d", sum(skipped_counts))
    row = F.col("row").withField("contaminated", F.size("leaks") > 0)
    return results.select(
        row.withField("leaks", F.sort_array("leaks")).alias("row")
    ).select("row.*")


@dataclass(frozen=True)
class LatentIndex:
    """Index of benchmark passages (targets) with their unit latent vectors, items and offsets."""

    settings: DecontaminationConfig
    space: latent.TermSpace
    basis: np.ndarray
    targets: np.ndarray
    owners: np.ndarray
    offsets: np.ndarray
    floors: np.ndarray
    faint: np.ndarray
    faint_terms: latent.SparseRows

    @classmethod
    def fit(
        cls,
        benchmark: pa.Table,
        item_indices: np.ndarray,
        texts: DataFrame,
        frequencies: np.ndarray,
        num_passages: int,
        settings: DecontaminationConfig,
    ) -> "LatentIndex":
        """Fit the latent space for the benchmark rows at ``item_indices``."""
        benchmark = benchmark.take(item_indices)
        item_passages = latent.extract_passages(
            benchmark["text"], settings.passage_words
        )
        space = latent.TermSpace.around(item_passages, frequencies, num_passages)

        corpus_df = texts.withColumn(
            "weight", F.lit(len(item_passages.texts) / max(num_passages, 1))
        )
        benchmark_df = texts.sparkSession.createDataFrame(benchmark.select(["text"]))
        weighted_df = corpus_df.union(benchmark_df.withColumn("weight", F.lit(1.0)))
        basis = latent.latent_basis(weighted_df, space, settings.rank)

        targets = space.vectors(item_passages) @ basis
        norms = np.maximum(np.linalg.norm(targets, axis=1, keepdims=True), 1e-6)
        norm_floors = np.minimum(norms.ravel(), float(np.quantile(norms, 0.05)))
        low_norm_indices = np.flatnonzero(norms < _LOW_NORM_THRESHOLD)
        low_norm_terms = space.vectors(
            item_passages.take(low_norm_indices)
        ).transposed()
        offsets = (
            item_passages.starts
            - item_passages.starts[
                np.searchsorted(item_passages.texts, item_passages.texts)
            ]
        )
        target_items = item_indices[item_passages.texts]
        return cls(
            settings,
            space,
            basis,
            targets / norms,
            target_items,
            offsets,
            norm_floors,
            low_norm_indices,
            low_norm_terms,
        )

    def candidates(
        self, passages: latent.Passages
    ) -> Iterator[tuple[float, int, int, int]]:
        """Yield (cosine, passage index, item index, item offset) for pairs meeting ``min_cosine``."""
        batches = chain(self._latent_cosines(passages), self._term_cosines(passages))
        for passage_indices, target_indices, cosines in batches:
            hits = np.flatnonzero(cosines >= self.settings.min_cosine)
            rows = passage_indices[hits // len(target_indices)]
            targets = target_indices[hits % len(target_indices)]
            columns = (
                cosines.take(hits),
                rows,
                self.owners[targets],
                self.offsets[targets],
            )
            yield from zip(*(column.tolist() for column in columns))

    def _latent_cosines(
        self, passages: latent.Passages
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of passage indices, target indices and their latent cosine matrix.

        A passage that shares one word with the benchmark has a low-norm latent vector with a
        misleadingly high cosine. Passage norms are therefore floored at the 5th percentile of the
        benchmark norms, or at the target's norm if lower, as it is for items made of rare words.
        """
        vectors = self.space.vectors(passages) @ self.basis
        norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
        eligible_indices = np.flatnonzero(
            norms >= self.settings.min_cosine * self.floors.min()
        )
        num_batches = (
            1 + len(eligible_indices) * len(self.targets) // _COSINES_PER_BATCH
        )
        for passage_indices in np.array_split(eligible_indices, num_batches):
            cosines = vectors[passage_indices] @ self.targets.T
            cosines /= np.maximum(norms[passage_indices, None], self.floors)
            yield passage_indices, np.arange(len(self.targets)), cosines

    def _term_cosines(
        self, passages: latent.Passages
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of cosines in the full term space for targets with a low latent norm.

        In the latent space, the words surrounding a copy of such a target would dominate its vector.
        """
        num_batches = 1 + len(passages.texts) * len(self.faint) // _COSINES_PER_BATCH
        for passage_indices in np.array_split(
            np.arange(len(passages.texts)), num_batches
        ):
            if len(self.faint):
                vectors = self.space.vectors(passages.take(passage_indices))
                yield passage_indices, self.faint, vectors.times_sparse(
                    self.faint_terms
                )


@dataclass(frozen=True)
class BenchmarkIndex:
    """A block of benchmark items with an n-gram index and, unless all are short, a latent index."""

    settings: DecontaminationConfig
    items: list[_BenchmarkItem]
    runs: NgramIndex
    similar: LatentIndex | None

    @classmethod
    def fit(
        cls,
        benchmark: pa.Table,
        texts: DataFrame,
        frequencies: np.ndarray,
        num_passages: int,
        settings: DecontaminationConfig,
    ) -> "BenchmarkIndex":
        """Index benchmark items for exact n-gram lookup and similarity search."""
        benchmark = benchmark.sort_by(
            [(name, "ascending") for name in benchmark.column_names]
        )
        items = list(_prepare_benchmark_items(benchmark, settings))
        ngram_index = NgramIndex()
        # An excerpt has at most one gap, so at least half of it is a contiguous n-gram.
        ngram_size = math.ceil(settings.excerpt_words / 2)
        for item_idx, item in enumerate(items):
            if item.is_searched:
                ngram_index.add(item_idx, item.words, min(ngram_size, len(item.words)))
        long_item_indices = np.flatnonzero([not item.is_short for item in items])
        if not len(long_item_indices):
            return cls(settings, items, ngram_index, None)
        latent_index = LatentIndex.fit(
            benchmark, long_item_indices, texts, frequencies, num_passages, settings
        )
        return cls(settings, items, ngram_index, latent_index)

    def verify(self, item: _BenchmarkItem, words: list[int]) -> _Leak | None:
        """Align the item with ``words`` and return the leak, or None if the overlap is too low."""
        settings = self.settings
        min_overlap = min(settings.min_overlap, settings.min_overlap_with_answer)
        if not (alignment := _find_best_alignment(item.words, words, min_overlap)):
            return None
        leak = self._leak(item, words, *alignment)
        threshold = (
            settings.min_overlap_with_answer
            if leak.has_answer
            else settings.min_overlap
        )
        return leak if leak.overlap >= threshold else None

    def verify_passage(
        self, item: _BenchmarkItem, offset: int, words: list[int]
    ) -> _Leak | None:
        """Return the leak, if any, for the item's passage starting at ``offset``."""
        passage = item.words[offset : offset + self.settings.passage_words]
        alignment = _find_best_alignment(passage, words, self.settings.min_overlap)
        return alignment and self._leak(item, words, *alignment)

    def verify_run(
        self, item: _BenchmarkItem, offset: int, words: list[int], pos: int
    ) -> _Leak | None:
        """Return the leak, if any, for an n-gram at ``offset`` in the item and ``pos`` in ``words``."""
        run_length = longest_prefix_match(words[pos:], item.words, offset)
        if item.is_short:
            leak = self._leak(item, words, run_length, pos, pos + run_length)
            return leak if leak.overlap == 1 and leak.has_answer else None
        left_length = longest_prefix_match(words[:pos][::-1], item.words[:offset][::-1])
        right_length = longest_prefix_match(
            words[pos + run_length :], item.words[offset + run_length :]
        )
        start, length = (
            (pos - left_length, run_length + left_length)
            if left_length > right_length
            else (pos, run_length + right_length)
        )
        if length < item.least_excerpt:
            return None
        return self._leak(item, words, length, start, start + length)

    def _leak(
        self, item: _BenchmarkItem, words: list[int], length: int, start: int, end: int
    ) -> _Leak:
        window = words[start : end + self.settings.passage_words + len(item.answer)]
        answer_candidates = (
            window[pos : pos + len(item.answer)] for pos in range(len(window))
        )
        return _Leak(
            length / len(item.words), item.answer in answer_candidates, start, end
        )


def compute_lcs_length(pattern: list[int], words: list[int]) -> tuple[int, int]:
    """Return the longest common subsequence (LCS) length and its earliest end offset in ``words``.

    Each row of the dynamic programming table is packed into one integer (Crochemore et al., "A fast
    and practical bit-vector algorithm for the longest common subsequence problem", 2001).
    """
    position_masks: dict[int, int] = {}
    for pos, word in enumerate(pattern):
        position_masks[word] = position_masks.get(word, 0) | 1 << pos
    row = full_mask = (1 << len(pattern)) - 1
    length = end_offset = 0
    for count, word in enumerate(words, 1):
        if matched := row & position_masks.get(word, 0):
            # A carry out of the highest bit means that the subsequence has grown.
            if row + matched > full_mask:
                length, end_offset = length + 1, count
            row = ((row + matched) | (row - matched)) & full_mask
    return length, end_offset


def _find_best_alignment(
    pattern: list[int], words: list[int], min_overlap: float
) -> tuple[int, int, int] | None:
    """Return the best alignment's (length, start, end), or None if it is below ``min_overlap``."""
    size = len(pattern)
    # Reject most candidates with a much cheaper check that ignores word order.
    if sum(map(set(words).__contains__, pattern)) / size < min_overlap:
        return None
    if compute_lcs_length(pattern, words)[0] / size < min_overlap:
        return None
    length = start = end = 0
    for window_start in range(0, len(words), max(size // 4, 1)):
        lcs_length, end_offset = compute_lcs_length(
            pattern, words[window_start : window_start + size * 3 // 2]
        )
        if lcs_length > length:
            length = lcs_length
            start = window_start
            end = window_start + end_offset
    start = end - compute_lcs_length(pattern[::-1], words[start:end][::-1])[1]
    return (length, start, end) if length / size >= min_overlap else None


def _merge_search_results(
    rows: DataFrame, block_results: Iterable[DataFrame], text_col: Column
) -> DataFrame:
    """Join the ``leaks`` from all blocks onto ``rows``, materializing only each block's hits."""
    join_key = F.xxhash64(text_col).alias("text_hash")
    hits = (
        stored(df.select(join_key, F.explode("leaks")), "leaks") for df in block_results
    )
    leaks_by_text = (
        union_by_name(*hits)
        .groupBy("text_hash")
        .agg(F.collect_set("col").alias("all_leaks"))
    )
    joined = rows.select("*", join_key).join(
        stored(leaks_by_text, "leaks-by-text"), "text_hash", "left"
    )
    return joined.select("row", F.coalesce("all_leaks", "leaks").alias("leaks"))


def _find_matches(index: BenchmarkIndex, texts: pa.Array) -> list:
    words = latent.extract_words(texts)
    passage_words = index.settings.passage_words
    hashes = words.hashes()
    passages = latent.Passages.of(hashes, words.bounds, passage_words)
    candidates = sorted(index.similar.candidates(passages)) if index.similar else []
    max_cosines = {
        (passage_idx, item_idx): cosine
        for cosine, passage_idx, item_idx, _ in candidates
    }
    best_matches: list[dict[int, Match]] = [{} for _ in range(len(texts))]

    def get_best_overlap(text_idx: int, item_idx: int) -> float:
        return (
            best_matches[text_idx][item_idx].overlap
            if item_idx in best_matches[text_idx]
            else 0
        )

    def get_window(
        text_idx: int, pos: int, margin: int, item: _BenchmarkItem
    ) -> tuple[int, list[int]]:
        window_start = max(pos - margin, words.bounds[text_idx])
        window_end = min(
            pos + 2 * passage_words + margin + len(item.answer),
            words.bounds[text_idx + 1],
        )
        return window_start, hashes[window_start:window_end].tolist()

    def update_best_match(
        text_idx: int,
        item_idx: int,
        cosine: float | None,
        window_start: int,
        leak: _Leak | None,
    ) -> None:
        if leak and leak.overlap > get_best_overlap(text_idx, item_idx):
            span = np.array(
                [
                    words.starts[window_start + leak.start],
                    words.ends[window_start + leak.end - 1],
                ]
            )
            match_fields = (
                index.items[item_idx].item_id,
                cosine,
                leak.overlap,
                leak.has_answer,
            )
            best_matches[text_idx][item_idx] = Match(
                *match_fields, *(span - words.text_starts[text_idx])
            )

    for (passage_idx, item_idx), cosine in sorted(
        max_cosines.items(), key=lambda pair: -pair[1]
    ):
        text_idx, item = passages.texts[passage_idx], index.items[item_idx]
        if get_best_overlap(text_idx, item_idx) < 1:
            window_start, window = get_window(
                text_idx, passages.starts[passage_idx], len(item.words) * 3 // 2, item
            )
            update_best_match(
                text_idx, item_idx, cosine, window_start, index.verify(item, window)
            )

    for pos, item_idx, offset in index.runs.find(hashes):
        text_idx, item = (
            words.bounds.searchsorted(pos, "right") - 1,
            index.items[item_idx],
        )
        is_continuation = (
            offset
            and pos > words.bounds[text_idx]
            and hashes[pos - 1] == item.words[offset - 1]
        )
        if not is_continuation and get_best_overlap(text_idx, item_idx) < 1:
            window_start, window = get_window(text_idx, pos, len(item.words), item)
            update_best_match(
                text_idx,
                item_idx,
                None,
                window_start,
                index.verify_run(item, offset, window, pos - window_start),
            )

    for cosine, passage_idx, item_idx, offset in reversed(candidates):
        text_idx, item = passages.texts[passage_idx], index.items[item_idx]
        if get_best_overlap(text_idx, item_idx) < passage_words / len(item.words) < 1:
            window_start, window = get_window(
                text_idx, passages.starts[passage_idx], passage_words * 3 // 2, item
            )
            update_best_match(
                text_idx,
                item_idx,
                cosine,
                window_start,
                index.verify_passage(item, offset, window),
            )

    match_type = pa.struct(list(zip(Match._fields, _MATCH_TYPES)))
    return [
        pa.array(
            [list(matches.values()) for matches in best_matches], pa.list_(match_type)
        )
    ]


def _prepare_benchmark_items(
    benchmark: pa.Table, settings: DecontaminationConfig
) -> Iterator[_BenchmarkItem]:
    min_words = max(settings.min_item_words, 1)
    for item_id, (words, weighted_length), (answer, _) in zip(
        benchmark["item_id"].to_pylist(),
        _tokenize_texts(benchmark["text"]),
        _tokenize_texts(benchmark["answer"]),
    ):
        excerpt_length = math.ceil(
            settings.excerpt_words * len(words) / (weighted_length or 1)
        )
        yield _BenchmarkItem(
            item_id,
            words or answer,
            answer or words[-settings.answer_words :],
            is_short=weighted_length < min_words,
            is_searched=len(words) + len(answer) >= min_words,
            least_excerpt=min(excerpt_length, len(words)),
        )


def _tokenize_texts(texts: pa.ChunkedArray) -> Iterator[tuple[list[int], float]]:
    """Yield each text's word hashes and length, counting unspaced-script characters as half a word."""
    words = latent.extract_words(texts)
    hashes = words.hashes()
    unspaced_mask = is_unspaced(words.codes[words.starts])
    for start, stop in pairwise(words.bounds.tolist()):
        yield hashes[start:stop].tolist(), stop - start - int(
            unspaced_mask[start:stop].sum()
        ) / 2
