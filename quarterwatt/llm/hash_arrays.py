"""Tables mapping 64-bit hashes to counts, built in a shuffle and memory-mapped as sorted arrays.

Rows are shuffled in blocks, each holding one task's rows for one shard. Row matrices use a
columnar layout, with shape (columns, rows), so that every column is contiguous.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from quarterwatt.llm import shared_files
from quarterwatt.llm.words import mix64, run_starts
from quarterwatt.storage import paths

BLOCKS_SCHEMA = "name string, shard long, block binary"
_BUFFERED_ROWS = 1_000_000


@dataclass(frozen=True)
class ShardedHashTable:
    """A table stored as one file per shard, partitioned by a routing hash (by default, of the key).

    There are few distinct rows of counts, so each file dictionary-encodes them. An entry is a
    single 64-bit integer: the key, with its lowest bits replaced by the dictionary code.
    """

    folder: str
    name: str
    shards: int
    width: int = 1

    def write(self, shard: int, keys: np.ndarray, counts: np.ndarray) -> None:
        """Write a shard's distinct keys, with one column of ``counts`` per key."""
        _, unique_indices, codes = np.unique(
            hash_rows(counts), return_index=True, return_inverse=True
        )
        code_bits = len(unique_indices).bit_length()
        entries = np.sort(keys >> code_bits << code_bits | codes.astype(np.uint64))
        with shared_files.writing(self._file(shard)) as sink:
            for part in ([len(unique_indices)], counts[:, unique_indices], entries):
                sink.write(np.ascontiguousarray(part, "<u8").ravel())

    def read(self, shard: int) -> np.ndarray:
        """Return the counts for all keys in a shard."""
        counts, entries, code_mask = self._open(shard)
        return counts[:, entries & code_mask]

    def find(
        self, keys: np.ndarray, routing_hashes: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a small, unique, positive ID and the counts for each key; both are 0 if absent."""
        shard_ids = assign_shards(
            mix64(keys) if routing_hashes is None else routing_hashes, self.shards
        )
        # Look up keys in sorted order so that pages are accessed sequentially.
        order = _argsort_by_shard_and_key(shard_ids, keys, self.shards.bit_length())
        entry_ids = np.zeros(len(keys), np.uint64)
        result = np.zeros((self.width, len(keys)), np.int64)
        keys = keys.take(order)
        shard_ids = shard_ids.take(order)
        for start, stop in pairwise([*run_starts(shard_ids), len(keys)]):
            shard = int(shard_ids[start])
            counts, entries, code_mask = self._open(shard)
            if len(entries):
                key_prefixes = keys[start:stop] & ~code_mask
                positions = np.searchsorted(entries, key_prefixes)
                codes = entries.take(positions, mode="clip") ^ key_prefixes
                is_hit = codes <= code_mask
                entry_ids[start:stop] = (positions * self.shards + shard + 1) * is_hit
                result[:, start:stop] = (
                    counts.take((codes * is_hit).view(np.int64), axis=1) * is_hit
                )
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(keys))
        return entry_ids.take(inverse_order), result.take(inverse_order, axis=1)

    def _open(self, shard: int) -> tuple[np.ndarray, np.ndarray, np.uint64]:
        if shard not in self._mapped:
            content = np.frombuffer(
                shared_files.memory_map_file(self._file(shard)), "<u8"
            )
            dict_size = int(content[0])
            counts, entries = np.split(content[1:], [dict_size * self.width])
            code_mask = np.uint64(2 ** dict_size.bit_length() - 1)
            self._mapped[shard] = (
                counts.view(np.int64).reshape(self.width, dict_size),
                entries,
                code_mask,
            )
        return self._mapped[shard]

    @cached_property
    def _mapped(self) -> dict:
        return {}

    def _file(self, shard: int) -> str:
        return paths.join(self.folder, self.name, f"{shard:06d}.bin")


def hash_rows(rows: np.ndarray) -> np.ndarray:
    """Hash each row, seeding with the column count so rows of different widths hash differently."""
    hashes = np.full(rows.shape[1], len(rows), np.uint64) * np.uint64(
        0x9E3779B97F4A7C15
    )
    for column in rows:
        hashes = mix64(hashes + column)
    return hashes


def assign_shards(routing_hashes: np.ndarray, num_shards: int) -> np.ndarray:
    """Map hashes to shard IDs by splitting the 64-bit hash space into equal ranges."""
    return ((routing_hashes >> 32) * np.uint64(num_shards) >> 32).astype(np.int64)


def combine(rows: np.ndarray, key_width: int) -> np.ndarray:
    """Group rows by the first ``key_width`` columns and sum the remaining columns."""
    keys = hash_rows(rows[:key_width])
    order = np.argsort(keys)
    group_starts = run_starts(keys[order])
    combined = rows.take(order[group_starts], axis=1)
    combined[key_width:] = np.add.reduceat(
        rows[key_width:].take(order, axis=1), group_starts, axis=1
    )
    return combined


def pre_aggregate(chunks: Iterable[np.ndarray], key_width: int) -> Iterator[np.ndarray]:
    """Pre-aggregate a stream of rows, one buffer at a time."""
    buffered = []
    for chunk in chunks:
        buffered.append(chunk)
        if sum(rows.shape[1] for rows in buffered) >= _BUFFERED_ROWS:
            yield combine(_concat_and_clear(buffered), key_width)
    if buffered:
        yield combine(_concat_and_clear(buffered), key_width)


def partition_into_blocks(
    name: str,
    rows: np.ndarray,
    num_shards: int,
    routing_hashes: np.ndarray | None = None,
) -> Iterator[pa.RecordBatch]:
    """Partition rows into compressed per-shard blocks, hashing the first column by default."""
    routing_hashes = mix64(rows[0]) if routing_hashes is None else routing_hashes
    # Sort each shard's rows by the first two columns, which then compress far better.
    order = np.argsort(rows[0] + rows[1] / (rows[1].max(initial=0) + 1.0))
    shard_ids = assign_shards(routing_hashes, num_shards)
    order = order[
        np.argsort(
            shard_ids.astype(np.min_scalar_type(num_shards))[order], kind="stable"
        )
    ]
    shard_ids = shard_ids[order]
    shard_starts = run_starts(shard_ids)
    blocks = [
        _compress_block(rows.take(indices, axis=1))
        for indices in np.split(order, shard_starts)[1:]
    ]
    if blocks:
        names = [name] * len(blocks)
        yield pa.record_batch(
            {"name": names, "shard": shard_ids[shard_starts], "block": blocks}
        )


def group_by_shard(blocks: DataFrame, num_shards: int) -> GroupedData:
    """Group blocks by name and shard, with one partition per shard."""
    typed_blocks = blocks.withColumn("shard", F.col("shard").cast("int"))
    return typed_blocks.repartitionById(num_shards, "shard").groupBy("name", "shard")


def merge_blocks(
    batches: Iterable[pa.RecordBatch], width: int, key_width: int
) -> np.ndarray:
    """Aggregate a shard's blocks incrementally, keeping little more than its distinct rows in memory."""
    chunks = [np.empty((width, 0), np.uint64)]
    remaining_capacity = 2 * _BUFFERED_ROWS
    for block in (block for batch in batches for block in batch["block"].drop_null()):
        chunks.append(_decompress_block(block.as_py(), width))
        remaining_capacity -= chunks[-1].shape[1]
        if remaining_capacity < 0:
            chunks = [combine(_concat_and_clear(chunks), key_width)]
            remaining_capacity = 2 * _BUFFERED_ROWS
    return combine(_concat_and_clear(chunks), key_width)


def _argsort_by_shard_and_key(
    shard_ids: np.ndarray, keys: np.ndarray, shard_bits: int
) -> np.ndarray:
    """Argsort by shard and leading key bits, packed into one integer for a much faster sort."""
    index_mask = np.uint64(2 ** len(keys).bit_length() - 1)
    packed = shard_ids.view(np.uint64) << 64 - shard_bits
    packed |= keys >> shard_bits
    packed &= ~index_mask
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    return (packed & index_mask).view(np.int64)


def _concat_and_clear(chunks: list[np.ndarray]) -> np.ndarray:
    concatenated = np.hstack(chunks)
    chunks.clear()
    return concatenated


def _compress_block(rows: np.ndarray) -> bytes:
    """Delta-encode the first column, then compress each byte plane in separate zstd blocks."""
    rows = np.vstack([np.diff(rows[0], prepend=np.uint64(0)), rows[1:]])
    planes = rows.view(np.uint8).reshape(len(rows), -1, 8).transpose(0, 2, 1).copy()
    stream = zstandard.ZstdCompressor(level=1).compressobj(planes.size)
    chunks = [
        stream.compress(plane.data) + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes.reshape(8 * len(rows), -1)
    ]
    return b"".join(chunks) + stream.flush()


def _decompress_block(block: bytes, width: int) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(block), np.uint8).reshape(width, 8, -1)
    rows = planes.transpose(0, 2, 1).copy().view(np.uint64).reshape(width, -1)
    rows[0] = np.cumsum(rows[0])
    return rows
