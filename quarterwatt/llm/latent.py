"""A latent semantic space for passages: TF-IDF vectors reduced by a distributed randomised SVD.

The SVD uses subspace iteration from a random start (Halko, Martinsson and Tropp, "Finding structure
with randomness", 2011). One pass over all passages aggregates their Gram matrix into a sparse
table. Tasks multiply its rows by the current basis, and only the summed product, whose size does
not depend on the corpus, is collected to the driver.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quarterwatt.llm.lineage import stored
from quarterwatt.llm.tasks import list_array, share, iter_slices, aggregate_array_sum
from quarterwatt.llm.words import (
    Words,
    letters_and_digits,
    prefix_sums,
    ranks_within,
    run_starts,
)

_TERM_BITS = 20
# Padding id for unused slots in a passage, one past the largest valid term id.
_NO_TERM = 2**_TERM_BITS
_OVERSAMPLING = 16

# Pack two column indices and the high bits of their values' product into one integer, so that a
# plain sort groups the products by matrix cell.
_PRODUCT_BITS = 64 - 2 * _TERM_BITS
_DROPPED_BITS = 31 - _PRODUCT_BITS
_PRODUCTS_AT_ONCE = 2**20
_CELLS_AT_ONCE = 2**20

_cached_triu_indices = cache(np.triu_indices)


@dataclass(frozen=True)
class Passages:
    """Sliding windows of words that cover whole texts with 50% overlap.

    Each has a text index, its first word's offset in the batch, and a row of distinct hashed terms.
    """

    texts: np.ndarray
    starts: np.ndarray
    terms: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray, offsets: np.ndarray, width: int) -> "Passages":
        """Build windows from word hashes and text offsets; a text's last one aligns to its end."""
        lengths, stride = np.diff(offsets), width // 2
        max_start = np.maximum(lengths - width, 0)
        counts = (-(-max_start // stride) + 1) * (lengths > 0)
        text_idx = np.repeat(np.arange(len(lengths)), counts)
        starts = offsets[text_idx] + np.minimum(
            ranks_within(counts) * stride, max_start[text_idx]
        )

        term_ids = np.pad((hashes >> (64 - _TERM_BITS)).astype(np.int32), (0, width))
        terms = np.lib.stride_tricks.sliding_window_view(term_ids, width)[starts]
        terms[np.arange(width) >= lengths[text_idx, None]] = _NO_TERM
        terms.sort(axis=1)
        terms[:, 1:][terms[:, 1:] == terms[:, :-1]] = _NO_TERM
        return cls(text_idx, starts, terms)

    def take(self, indices: np.ndarray) -> "Passages":
        """Return the passages at the given indices."""
        return Passages(self.texts[indices], self.starts[indices], self.terms[indices])


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in coordinate (COO) format, with entries sorted by row."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def transposed(self) -> "SparseRows":
        """Return the transpose of the matrix."""
        order = np.argsort(self.columns, kind="stable")
        entries = self.columns[order], self.rows[order], self.values[order]
        return SparseRows(*entries, self.shape[::-1])

    def times_sparse(self, other: "SparseRows") -> np.ndarray:
        """Multiply by another sparse matrix and return a dense result."""
        row_nnz = np.bincount(other.rows, minlength=other.shape[0])
        counts = row_nnz[self.columns]
        starts = prefix_sums(row_nnz)[self.columns]
        left_idx = np.repeat(np.arange(len(counts)), counts)
        right_idx = starts[left_idx] + ranks_within(counts)
        height, width = self.shape[0], other.shape[1]
        cells = self.rows[left_idx] * width + other.columns[right_idx]
        sums = np.bincount(
            cells, self.values[left_idx] * other.values[right_idx], height * width
        )
        return sums.reshape(height, width)

    def __matmul__(self, dense: np.ndarray) -> np.ndarray:
        # Group rows with the same number of nonzeros into batched dense multiplications.
        row_nnz = np.bincount(self.rows, minlength=self.shape[0])
        starts = prefix_sums(row_nnz)
        product = np.zeros((self.shape[0], dense.shape[1]), dense.dtype)
        for nnz in np.unique(row_nnz[row_nnz > 0]):
            group_rows = np.flatnonzero(row_nnz == nnz)
            batch_size = max(512 // nnz, 1)
            for offset in range(0, len(group_rows), batch_size):
                rows = group_rows[offset : offset + batch_size]
                entries = starts[rows, None] + np.arange(nnz)
                factors = dense.take(self.columns[entries], axis=0)
                product[rows] = (self.values[entries][:, None] @ factors)[:, 0]
        return product


@dataclass(frozen=True)
class TermSpace:
    """TF-IDF weights of all terms, and a column index for each vocabulary term (-1 otherwise)."""

    width: int
    weights: np.ndarray
    columns: np.ndarray
    size: int

    @classmethod
    def around(
        cls, targets: Passages, frequencies: np.ndarray, num_passages: int
    ) -> "TermSpace":
        """Build a space from the targets' terms; no others affect inner products with them."""
        idf = 1 + np.log((1 + num_passages) / (1 + frequencies))
        vocab = np.setdiff1d(targets.terms, [_NO_TERM])
        columns = np.full(_NO_TERM + 1, -1, np.int32)
        columns[vocab] = np.arange(len(vocab))
        return cls(
            targets.terms.shape[1], np.append(idf, 0).astype("f4"), columns, len(vocab)
        )

    def vectors(self, passages: Passages) -> SparseRows:
        """Compute L2-normalised TF-IDF vectors (binary TF) and return their vocabulary columns."""
        weights = self.weights.take(passages.terms)
        columns = self.columns.take(passages.terms)
        norms = np.sqrt(np.einsum("ij,ij->i", weights, weights))
        in_vocab_idx = np.flatnonzero(columns >= 0)
        rows = in_vocab_idx // self.width
        values = weights.take(in_vocab_idx) / norms[rows]
        return SparseRows(
            rows, columns.take(in_vocab_idx), values, (len(norms), self.size)
        )


def extract_words(texts: pa.Array) -> Words:
    """Tokenize into lowercase alphanumeric runs, or single letters for scripts without spaces."""
    return Words.of(texts, letters_and_digits()).split_unspaced()


def extract_passages(texts: pa.Array, width: int) -> Passages:
    """Tokenize texts and split them into overlapping passages of up to ``width`` words."""
    words = extract_words(texts)
    return Passages.of(words.hashes(), words.bounds, width)


def passage_frequencies(texts: DataFrame, width: int) -> tuple[np.ndarray, int]:
    """Return the number of ``text`` passages containing each term, and the total passage count."""

    def count_terms(total: np.ndarray, batch: pa.RecordBatch) -> None:
        for _, passages in _iter_passage_slices(batch, width):
            np.add.at(total, passages.terms.ravel(), 1.0)
            total[-1] += len(passages.terms)

    totals = aggregate_array_sum(texts, (_NO_TERM + 2,), count_terms)
    return totals[:_NO_TERM], int(totals[-1])


def latent_basis(
    texts: DataFrame, space: TermSpace, rank: int, power_steps: int = 2
) -> np.ndarray:
    """Return the top right singular vectors of the passage-term matrix of ``text``, as columns.

    Each passage is weighted by its row's ``weight``, which must be non-negative.
    """
    triangle = stored(_compute_gram_triangle(texts, space), "gram-matrix")

    def multiply_by_gram(basis: np.ndarray) -> np.ndarray:
        broadcast_basis = share(texts.sparkSession, basis.astype(np.float32))

        def accumulate_product(total: np.ndarray, batch: pa.RecordBatch) -> None:
            dense = broadcast_basis.value
            for block in (batch[chunk] for chunk in iter_slices(batch["columns"])):
                rows = np.repeat(
                    block["row"].to_numpy(), block["columns"].value_lengths().to_numpy()
                )
                lower = SparseRows(
                    rows, *_flatten_sparse_rows(block), (len(dense), len(dense))
                ).transposed()
                total += lower @ dense
                total += lower.transposed() @ dense

        product = aggregate_array_sum(triangle, basis.shape, accumulate_product)
        broadcast_basis.unpersist()
        return product

    basis = np.random.default_rng(0).standard_normal((space.size, rank + _OVERSAMPLING))
    for _ in range(power_steps):
        basis, _ = np.linalg.qr(multiply_by_gram(basis))
    _, rotation = np.linalg.eigh(basis.T @ multiply_by_gram(basis))
    return (basis @ rotation[:, ::-1][:, :rank]).astype(np.float32)


def _compute_gram_triangle(texts: DataFrame, space: TermSpace) -> DataFrame:
    """Compute the sparse rows of the upper triangle U such that U + U.T is the Gram matrix."""
    schema = "row int, columns array<int>, values array<float>"
    vocab_size = space.size
    broadcast_space = share(texts.sparkSession, space)

    def to_record_batch(
        rows: np.ndarray, columns: np.ndarray, values: np.ndarray
    ) -> pa.RecordBatch:
        starts = run_starts(rows)
        offsets = np.append(starts, len(rows))
        lists = list_array(offsets, columns.astype("i4")), list_array(
            offsets, values.astype("f4")
        )
        return pa.record_batch(
            [rows[starts].astype("i4"), *lists], ["row", "columns", "values"]
        )

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cells, sums in _sum_by_cell(
            _iter_packed_products(batches, broadcast_space.value)
        ):
            yield to_record_batch(cells >> _TERM_BITS, cells & _NO_TERM - 1, sums)

    def merge_row_sums(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        row = key[0].as_py()
        sums = sum(
            np.bincount(*_flatten_sparse_rows(batch), vocab_size) for batch in batches
        )
        sums[row] /= 2
        columns = np.flatnonzero(sums)
        yield to_record_batch(np.full(len(columns), row), columns, sums[columns])

    return (
        texts.mapInArrow(sum_partition, schema)
        .groupBy("row")
        .applyInArrow(merge_row_sums, schema)
    )


def _iter_packed_products(
    batches: Iterable[pa.RecordBatch], space: TermSpace
) -> Iterator[np.ndarray]:
    """Yield buffers with the packed cell and weighted product of each term pair in a passage."""
    buffer, capacity = [], _PRODUCTS_AT_ONCE
    for columns, values in (
        group
        for batch in batches
        for group in _batch_passages_by_term_count(batch, space)
    ):
        left_idx, right_idx = _cached_triu_indices(len(columns))
        packed = (columns << _TERM_BITS + _PRODUCT_BITS)[left_idx]
        packed |= (columns << _PRODUCT_BITS)[right_idx]
        packed |= (values[left_idx] * values[right_idx]).view(
            np.uint32
        ) >> _DROPPED_BITS
        buffer.append(packed.ravel())
        if (capacity := capacity - packed.size) <= 0:
            packed = np.concatenate(buffer)
            buffer = []
            capacity = _PRODUCTS_AT_ONCE
            yield packed
    if buffer:
        yield np.concatenate(buffer)


def _batch_passages_by_term_count(
    batch: pa.RecordBatch, space: TermSpace
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield columns and values, by term and passage, in bounded batches of equal term count.

    Values are scaled by the square root of their weight, so pairwise products get the full weight.
    """
    for chunk, passages in _iter_passage_slices(batch, space.width):
        vectors = space.vectors(passages)
        scales = np.sqrt(batch["weight"][chunk].to_numpy())
        columns = vectors.columns.astype(np.uint64)
        values = (
            vectors.values * scales.astype(np.float32)[passages.texts][vectors.rows]
        )
        row_nnz = np.bincount(vectors.rows)
        starts = prefix_sums(row_nnz)[:-1]
        for nnz in np.unique(row_nnz[row_nnz > 0]).tolist():
            group_starts = starts[row_nnz == nnz]
            batch_size = max(_PRODUCTS_AT_ONCE // nnz**2, 1)
            for offset in range(0, len(group_starts), batch_size):
                entries = (
                    group_starts[offset : offset + batch_size] + np.arange(nnz)[:, None]
                )
                yield columns.take(entries), values.take(entries)


def _sum_by_cell(
    buffers: Iterable[np.ndarray],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sum packed products by cell, flushing sorted cells and sums at ``_CELLS_AT_ONCE`` cells."""
    cells = sums = None
    for packed in buffers:
        packed.sort()
        products = (packed.astype(np.uint32) & 2**_PRODUCT_BITS - 1) << _DROPPED_BITS
        packed >>= _PRODUCT_BITS
        starts = run_starts(packed)
        batch_cells = packed[starts]
        batch_sums = np.add.reduceat(products.view(np.float32), starts)
        if cells is None:
            cells, sums = batch_cells, batch_sums
        else:
            positions = np.searchsorted(cells, batch_cells)
            exists = cells.take(positions, mode="clip") == batch_cells
            sums[positions[exists]] += batch_sums[exists]
            new_idx = np.flatnonzero(~exists)
            cells = np.insert(cells, positions[new_idx], batch_cells[new_idx])
            sums = np.insert(sums, positions[new_idx], batch_sums[new_idx])
        if len(cells) >= _CELLS_AT_ONCE:
            yield cells, sums
            cells = sums = None
    if cells is not None:
        yield cells, sums


def _flatten_sparse_rows(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return batch["columns"].flatten().to_numpy(), batch["values"].flatten().to_numpy()


def _iter_passage_slices(
    batch: pa.RecordBatch, width: int
) -> Iterator[tuple[slice, Passages]]:
    for chunk in iter_slices(batch["text"]):
        yield chunk, extract_passages(batch["text"][chunk], width)
