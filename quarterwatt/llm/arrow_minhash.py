"""Vectorized NumPy implementations of the three most expensive functions in ``minhash``."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterwatt.llm import hash_arrays
from quarterwatt.llm.minhash import SHORT_LINE_LENGTH, LineSimilarity
from quarterwatt.llm.tasks import ship_code, iter_slices, text_or_empty
from quarterwatt.llm.words import code_points, prefix_sums

# Odd multipliers with well-mixed bits: two 32-bit for the hash rings, one 64-bit to compare sets.
_SHINGLE_HASH32_MULTIPLIERS = np.uint32([0x9E3779B1, 0x85EBCA77])
_SHINGLE_HASH64_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SLICE_BYTES = 128 * 1024
_ROWS_PER_SHARD = 1_000_000


def band_buckets(lines: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Compute LSH buckets like ``minhash.band_buckets``, but with different hash functions."""
    ship_code(lines.sparkSession)

    def assign_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            short_lines = batch.filter(
                pc.less(pc.utf8_length(batch["line"]), SHORT_LINE_LENGTH)
            )
            for multiplier, rows in zip(
                _SHINGLE_HASH32_MULTIPLIERS, (batch, short_lines)
            ):
                for chunk in (
                    rows[span] for span in iter_slices(rows["line"], _SLICE_BYTES)
                ):
                    above, below = _compute_lsh_buckets(
                        chunk["line"], multiplier, similarity
                    )
                    out = chunk.drop_columns("line").take(
                        np.arange(above.size) // above.shape[1]
                    )
                    out = out.append_column("above", above.ravel())
                    yield out.append_column("below", below.ravel())

    schema = lines.drop("line").schema.add("above", "long").add("below", "long")
    return lines.withColumn("line", text_or_empty("line")).mapInArrow(
        assign_buckets, schema
    )


def shared_buckets(bands: DataFrame) -> DataFrame:
    """Find shared buckets like ``minhash.shared_buckets``, shuffling counts in blocks, not rows."""
    ship_code(bands.sparkSession)
    num_shards = 1 + bands.count() // _ROWS_PER_SHARD

    def count_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets = (np.concatenate(batch.columns).view(np.uint64) for batch in batches)
        initial_counts = (np.array([chunk, np.ones_like(chunk)]) for chunk in buckets)
        for partial_counts in hash_arrays.pre_aggregate(initial_counts, 1):
            yield from hash_arrays.partition_into_blocks(
                "buckets", partial_counts, num_shards
            )

    def find_shared(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        buckets, counts = hash_arrays.merge_blocks(batches, 2, 1)
        yield pa.record_batch({"bucket": buckets[counts > 1].view(np.int64)})

    blocks = bands.select("above", "below").mapInArrow(
        count_buckets, hash_arrays.BLOCKS_SCHEMA
    )
    return hash_arrays.group_by_shard(blocks, num_shards).applyInArrow(
        find_shared, "bucket long"
    )


def similar_pairs(pairs: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Filter candidate pairs by Jaccard similarity, like ``minhash.similar_pairs``."""
    ship_code(pairs.sparkSession)
    line_cols = ["line_a", "line_b"]

    def shingle(lines: pa.Array) -> list[np.ndarray]:
        hashes, counts = _hash_shingles(
            lines, _SHINGLE_HASH64_MULTIPLIER, similarity.shingle_size
        )
        return np.split(hashes, np.cumsum(counts[:-1]))

    def verify_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in (
                batch[span] for span in iter_slices(batch["line_a"], _SLICE_BYTES)
            ):
                scores = np.fromiter(
                    map(_jaccard, *(shingle(chunk[c]) for c in line_cols)), float
                )
                yield chunk.drop_columns(line_cols).filter(
                    scores >= similarity.threshold
                )

    sanitized_df = pairs.withColumns({c: F.make_valid_utf8(c) for c in line_cols})
    return sanitized_df.mapInArrow(verify_pairs, pairs.drop(*line_cols).schema)


def _compute_lsh_buckets(
    lines: pa.Array, multiplier: np.uint32, similarity: LineSimilarity
) -> np.ndarray:
    """Return LSH buckets indexed by side (above or below the probe point), line and band pair."""
    hashes, counts = _hash_shingles(lines, multiplier, similarity.shingle_size)
    # Prefix each hash with its line index so that a single sort orders every line's hash ring.
    line_prefixes = np.arange(len(lines)) << 32
    rings = np.repeat(line_prefixes, counts)
    rings |= hashes
    rings.sort()

    n_pairs = similarity.band_pairs
    band_size = similarity.band_size
    probe_points = (np.arange(band_size * n_pairs) << 32) // (band_size * n_pairs)
    offsets = prefix_sums(counts)[:-1, None]
    positions = np.searchsorted(rings, line_prefixes[:, None] | probe_points) - offsets
    neighbors = (
        rings[offsets + np.array([positions, positions - 1]) % counts[:, None]]
        & 0xFFFFFFFF
    )
    salted = neighbors | np.arange(2 * band_size * n_pairs).reshape(2, 1, -1) << 32
    band_rows = (
        salted.reshape(-1, band_size, n_pairs).transpose(1, 0, 2).reshape(band_size, -1)
    )
    return (
        hash_arrays.hash_rows(band_rows.view(np.uint64))
        .view(np.int64)
        .reshape(2, -1, n_pairs)
    )


def _hash_shingles(
    lines: pa.Array, multiplier: np.unsignedinteger, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes, in the multiplier's dtype, and the shingle count per line."""
    lines = pc.utf8_rpad(lines, size, "\n")
    counts = pc.utf8_length(lines).to_numpy() - size + 1
    characters = code_points("".join(lines.to_pylist())).astype(
        multiplier.dtype, copy=False
    )
    hashes = characters.copy()
    for offset in range(1, size):
        hashes *= multiplier
        hashes[:-offset] += characters[offset:]
    for _ in range(2):
        hashes ^= hashes >> 15
        hashes *= multiplier

    is_full_shingle = np.ones(len(hashes), bool)
    is_full_shingle[np.cumsum(counts + size - 1)[:, None] - np.arange(1, size)] = False
    return hashes[is_full_shingle], counts


def _jaccard(one: np.ndarray, other: np.ndarray) -> float:
    sorted_hashes = map(np.sort, (one, other, np.concatenate([one, other])))
    n_one, n_other, n_union = (
        1 + np.count_nonzero(arr[1:] != arr[:-1]) for arr in sorted_hashes
    )
    return (n_one + n_other - n_union) / n_union
