"""Link 64-bit fingerprints within a Hamming distance using the generalized pigeonhole principle.

Split the bits into m partitions and assign each a threshold of at least -1, such that the thresholds
sum to ``distance - m + 1``. Two fingerprints within the distance are then within the threshold in
at least one partition. Thresholds are chosen per fingerprint, so each can avoid partitions where it
falls in a hot bucket (Qin et al., "GPH: similarity search in Hamming space", ICDE 2018).
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterwatt.llm.lineage import stored
from quarterwatt.llm.tasks import share, aggregate_array_sum

_FINGERPRINT_BITS = 64
_SEGMENT_BITS = 11
_CHUNK_SIZE = 256
_PROBES_PER_BATCH = 2**19

type Bits = tuple[int, ...]


@dataclass(frozen=True)
class ProbePlanner:
    """Plans bucket probes from the bit partitions and statistics that estimate candidate counts.

    Each partition is split into segments of a few bits. ``neighbours[segment][value, d]`` is the
    fraction of all fingerprints that differ from ``value`` in exactly ``d`` of the segment's bits.
    """

    partitions: list[Bits]
    neighbours: dict[Bits, np.ndarray]
    count: int
    distance: int

    def costs(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return probes plus estimated candidates, by partition, fingerprint and threshold (from -1)."""
        bits = _to_bit_matrix(fingerprints)
        num_distances = self.distance + 1
        costs = np.zeros((len(self.partitions), len(fingerprints), num_distances + 1))
        for cost, partition in zip(costs, self.partitions):
            # Segments are assumed to be independent, so convolve their distance distributions.
            distance_pmf = np.tile(np.eye(1, num_distances), (len(fingerprints), 1))
            for segment in _split_into_segments(partition):
                segment_pmf = self.neighbours[segment][_segment_value(bits, segment)]
                convolved = [
                    (distance_pmf[:, : d + 1] * segment_pmf[:, d::-1]).sum(axis=1)
                    for d in range(num_distances)
                ]
                distance_pmf = np.column_stack(convolved)
            probe_counts = [math.comb(len(partition), d) for d in range(num_distances)]
            cost[:, 1:] = np.cumsum(self.count * distance_pmf + probe_counts, axis=1)
        return costs

    def probes(
        self, fingerprints: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield parallel arrays of query fingerprints and the buckets they must probe."""
        for partition, thresholds in zip(
            self.partitions, allocate_thresholds(self.costs(fingerprints))
        ):
            for threshold in np.unique(thresholds[thresholds >= 0]):
                flip_masks = _build_flip_masks(partition, int(threshold))
                queries = fingerprints[thresholds == threshold]
                num_batches = 1 + queries.size * flip_masks.size // _PROBES_PER_BATCH
                for query_batch in np.array_split(queries, num_batches):
                    buckets = (query_batch & _to_bitmask(partition))[
                        :, None
                    ] ^ flip_masks
                    yield np.repeat(query_batch, len(flip_masks)), buckets.ravel()


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, num_partitions: int
) -> DataFrame:
    """Return edges ``(a, b)`` that connect distinct ``fingerprint`` values within ``max_distance``.

    Buckets are split into chunks of bounded size. Each task immediately reduces its verified pairs
    to a spanning forest, preserving connected components without emitting every pair as a row.
    """
    planner = plan_probes(fingerprints, max_distance, num_partitions)
    shared_planner = share(fingerprints.sparkSession, planner)

    def generate_probes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for queries, buckets in shared_planner.value.probes(
                batch["fingerprint"].to_numpy()
            ):
                yield pa.record_batch({"fingerprint": queries, "bucket": buckets})

    def is_match(candidate: Column) -> Column:
        query = F.col("fingerprint")
        return (candidate < query) & (
            F.bit_count(candidate.bitwiseXOR(query)) <= max_distance
        )

    return (
        fingerprints.mapInArrow(generate_probes, "fingerprint long, bucket long")
        .join(
            _build_bucket_chunks(fingerprints, planner.partitions).hint("shuffle_hash"),
            "bucket",
        )
        .select("fingerprint", F.filter("members", is_match).alias("close"))
        .filter(F.size("close") > 0)
        .mapInArrow(_build_spanning_forests, "a long, b long")
    )


def plan_probes(
    fingerprints: DataFrame, max_distance: int, num_partitions: int
) -> ProbePlanner:
    """Choose the bit partitions and compute per-segment histograms over all fingerprints."""

    def update_cooccurrence(total: np.ndarray, batch: pa.RecordBatch) -> None:
        bits = _to_bit_matrix(batch["fingerprint"].to_numpy())
        augmented_bits = np.column_stack([bits, np.ones(len(bits))])
        total += augmented_bits.T @ augmented_bits

    cooccurrence = aggregate_array_sum(
        fingerprints,
        (_FINGERPRINT_BITS + 1, _FINGERPRINT_BITS + 1),
        update_cooccurrence,
    )
    count = max(int(cooccurrence[-1, -1]), 1)
    partitions = group_correlated_bits(cooccurrence[:-1, :-1] / count, num_partitions)
    segments = [
        segment
        for partition in partitions
        for segment in _split_into_segments(partition)
    ]

    def update_histograms(totals: np.ndarray, batch: pa.RecordBatch) -> None:
        bits = _to_bit_matrix(batch["fingerprint"].to_numpy())
        for total, segment in zip(totals, segments):
            total += np.bincount(_segment_value(bits, segment), minlength=len(total))

    histograms = (
        aggregate_array_sum(
            fingerprints, (len(segments), 2**_SEGMENT_BITS), update_histograms
        )
        / count
    )
    neighbours = {
        segment: _sum_by_hamming_distance(hist, max_distance)
        for segment, hist in zip(segments, histograms)
    }
    return ProbePlanner(partitions, neighbours, count, max_distance)


def group_correlated_bits(cooccurrence: np.ndarray, num_partitions: int) -> list[Bits]:
    """Greedily group bits into evenly sized partitions, given their pairwise co-occurrence rates.

    Grouping correlated bits skews a partition's bucket sizes. This is intentional: a fingerprint
    then falls in hot buckets in few partitions and can allocate its thresholds to the others.
    """
    means = np.diag(cooccurrence)
    stddevs = np.sqrt(np.maximum(means * (1 - means), 1e-12))
    abs_corr = np.abs(cooccurrence - np.outer(means, means)) / np.outer(
        stddevs, stddevs
    )
    np.fill_diagonal(abs_corr, 0)

    unassigned = list(range(_FINGERPRINT_BITS))
    groups = []
    for size in map(len, np.array_split(unassigned, num_partitions)):
        group = [
            unassigned.pop(
                abs_corr[np.ix_(unassigned, unassigned)].max(axis=1).argmax()
            )
        ]
        while len(group) < size:
            group.append(
                unassigned.pop(abs_corr[np.ix_(unassigned, group)].sum(axis=1).argmax())
            )
        groups.append(tuple(group))
    return groups


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find the minimum-cost thresholds per partition and fingerprint using dynamic programming.

    ``costs[p, f, u]`` is the cost of threshold ``u - 1``. For each fingerprint, the ``u`` values
    across partitions must sum to the maximum ``u``, which is the distance plus one.
    """
    _, count, num_levels = costs.shape
    min_costs, backpointers = costs[0], []
    for cost in costs[1:]:
        candidate_costs = np.full((num_levels, count, num_levels), np.inf)
        for level in range(num_levels):
            candidate_costs[level, :, level:] = (
                min_costs[:, : num_levels - level] + cost[:, level, None]
            )
        min_costs = candidate_costs.min(axis=0)
        backpointers.append(candidate_costs.argmin(axis=0))

    remaining = np.full(count, num_levels - 1)
    allocations = []
    for best_levels in reversed(backpointers):
        allocations.append(best_levels[np.arange(count), remaining])
        remaining = remaining - allocations[-1]
    return np.array([remaining, *reversed(allocations)]) - 1


def _build_bucket_chunks(fingerprints: DataFrame, partitions: list[Bits]) -> DataFrame:
    """Bucket fingerprints by each partition's bits, salting hot buckets to about ``_CHUNK_SIZE``."""
    buckets = [
        F.col("fingerprint").bitwiseAND(int(_to_bitmask(partition)))
        for partition in partitions
    ]
    entries = fingerprints.withColumn("bucket", F.explode(F.array(*buckets)))
    chunk_counts = entries.groupBy("bucket").agg(
        F.ceil(F.count("*") / _CHUNK_SIZE).alias("chunks")
    )
    hot_buckets = stored(chunk_counts.filter(F.col("chunks") > 1), "crowded-buckets")
    chunks = (
        entries.join(hot_buckets, "bucket", "left")
        .groupBy("bucket", F.pmod(F.xxhash64("fingerprint"), F.col("chunks")))
        .agg(F.collect_list("fingerprint").alias("members"))
    )
    return stored(chunks.select("bucket", "members"), "bucket-chunks")


def _build_spanning_forests(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        queries = batch["fingerprint"].take(batch["close"].value_parent_indices())
        pairs = np.array([queries.to_numpy(), batch["close"].flatten().to_numpy()])
        nodes, edges = np.unique(pairs, return_inverse=True)
        parents = np.arange(len(nodes))
        while edges.size:
            np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
            while (parents != parents[parents]).any():
                parents = parents[parents]
            edges = parents[edges]
            edges = edges[:, edges[0] != edges[1]]
        yield pa.record_batch({"a": nodes, "b": nodes[parents]})


def _sum_by_hamming_distance(histogram: np.ndarray, max_distance: int) -> np.ndarray:
    """For each value, sum the frequencies of the values at each Hamming distance from it."""
    table = np.zeros((len(histogram), max_distance + 1))
    table[:, 0] = histogram
    for bit in range(_SEGMENT_BITS):
        table[:, 1:] += table[np.arange(len(histogram)) ^ (1 << bit), :-1]
    return table


@cache
def _build_flip_masks(partition: Bits, threshold: int) -> np.ndarray:
    bit_subsets = (
        bits for size in range(threshold + 1) for bits in combinations(partition, size)
    )
    return np.array([_to_bitmask(bits) for bits in bit_subsets])


def _to_bitmask(bits: Bits) -> np.int64:
    return np.uint64(sum(1 << bit for bit in bits)).view(np.int64)


def _split_into_segments(partition: Bits) -> list[Bits]:
    return [
        partition[start : start + _SEGMENT_BITS]
        for start in range(0, len(partition), _SEGMENT_BITS)
    ]


def _to_bit_matrix(fingerprints: np.ndarray) -> np.ndarray:
    return (fingerprints[:, None] >> np.arange(_FINGERPRINT_BITS)) & 1


def _segment_value(bits: np.ndarray, segment: Bits) -> np.ndarray:
    return bits[:, segment] @ (1 << np.arange(len(segment)))
