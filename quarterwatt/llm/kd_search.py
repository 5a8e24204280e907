"""Exact maximum inner product search, using one KD-tree per vector shard."""

import heapq
import math
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterwatt.llm.lineage import stored
from quarterwatt.llm.tasks import ship_code

_HITS_SCHEMA = "query_id long, vec_id long, score long"
_INT64_INFO = np.iinfo(np.int64)


def quantize(column: str, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``; null and non-finite values become null."""

    def to_fixed_point(component: Column) -> Column:
        value = component.cast("double")
        return F.when(F.abs(value) < math.inf, F.floor(value * scale))

    return F.transform(column, to_fixed_point)


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 20,
    shard_size: int = 16_384,
    block_size: int = 4096,
    leaf_size: int = 256,
) -> DataFrame:
    """Return the top ``k`` per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and an integer array ``vector``. Each task processes one shard of
    about ``shard_size`` vectors and one block of about ``block_size`` queries. Both are hash
    partitioned so that identical vectors do not cause skew. Each block first searches one shard.
    The resulting k-th scores are then used to prune and filter worse hits in all other shards.

    Scores are exact, but are clamped to the int64 range. Ties are broken by the smaller ID, and a
    query never matches its own ID. Rows with a null ID, vector or component are dropped. Shorter
    vectors are zero-padded. Duplicate vectors are returned separately, duplicate queries count
    once, and different queries with the same ID share one set of ``k`` results.
    """
    ship_code(vectors.sparkSession)
    vectors = stored(_filter_valid_vectors(vectors), "vectors")
    queries = stored(_filter_valid_vectors(queries).distinct(), "query-vectors")
    num_shards = max(math.ceil(vectors.count() / shard_size), 1)
    num_blocks = max(math.ceil(queries.count() / block_size), 1)

    # The stored file's row index is stable across retries and spreads duplicate rows over shards.
    row_hash = F.xxhash64("vec_id", "_metadata.row_index")
    vectors = vectors.withColumn("shard", F.pmod(row_hash, F.lit(num_shards)))
    queries = queries.withColumn(
        "block", F.pmod(F.xxhash64("vec_id", "vector"), F.lit(num_blocks))
    )
    is_initial_shard = F.col("shard") == F.col("block") % num_shards

    def search_cogroup(query_block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(query_block, shard, k, leaf_size)

    def search(query_df: DataFrame, pair_filter: Column) -> DataFrame:
        left = (
            query_df.withColumn("shard", _explode_range(num_shards))
            .filter(pair_filter)
            .groupBy("shard", "block")
        )
        right = (
            vectors.withColumn("block", _explode_range(num_blocks))
            .filter(pair_filter)
            .groupBy("shard", "block")
        )
        return left.cogroup(right).applyInArrow(search_cogroup, _HITS_SCHEMA)

    unbounded_queries = queries.withColumn("kth", F.lit(None).cast("long"))
    initial_hits = stored(
        _rank_top_k(search(unbounded_queries, is_initial_shard), k), "first-hits"
    )
    kth_scores = (
        initial_hits.filter(F.col("rank") == k)
        .select("query_id", "score")
        .toDF("vec_id", "kth")
    )
    remaining_hits = search(
        queries.join(kth_scores, "vec_id", "left"), ~is_initial_shard
    )
    return _rank_top_k(initial_hits.drop("rank").unionByName(remaining_hits), k)


@dataclass(frozen=True)
class KDTree:
    """A KD-tree node with a tight bounding box and either row indices (leaf) or two children."""

    low: np.ndarray
    high: np.ndarray
    rows: np.ndarray | None
    halves: tuple["KDTree", ...]

    @classmethod
    def build(
        cls, points: np.ndarray, row_indices: np.ndarray, leaf_size: int
    ) -> "KDTree":
        """Build a tree by recursively splitting the given rows at their widest dimension's median."""
        node_points = points[row_indices]
        low = node_points.min(axis=0)
        high = node_points.max(axis=0)
        if len(row_indices) <= leaf_size:
            return cls(low, high, row_indices, ())
        middle = len(row_indices) // 2
        order = np.argpartition(node_points[:, (high - low).argmax()], middle)
        children = (
            cls.build(points, row_indices[half], leaf_size)
            for half in np.split(order, [middle])
        )
        return cls(low, high, None, tuple(children))


class TopKHits:
    """Tracks each query's current top ``k`` hits and the minimum score required of a new hit."""

    def __init__(self, query_ids: np.ndarray, kth_scores: np.ndarray, k: int):
        self.query_ids = query_ids
        self.kth = kth_scores.copy()
        self.compared = 0
        self._ids, self._scores = np.zeros((2, len(kth_scores), k), np.int64)
        self._filled = np.zeros((len(kth_scores), k), bool)

    def offer(
        self, query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Update the top hits from a score matrix with one row per query and one column per ID."""
        k = self._filled.shape[1]
        self.compared += scores.size
        thresholds = self.kth[query_indices]
        if len(ids) > k and (is_unbounded := thresholds == _INT64_INFO.min).any():
            is_self_match = ids == self.query_ids[query_indices[is_unbounded], None]
            masked_scores = np.where(
                is_self_match, _INT64_INFO.min, scores[is_unbounded]
            )
            thresholds[is_unbounded] = np.partition(masked_scores, -k, axis=1)[:, -k]
        rows, columns = np.divmod(
            np.flatnonzero(scores >= thresholds[:, None]), len(ids)
        )
        not_self_match = ids[columns] != self.query_ids[query_indices[rows]]
        rows = rows[not_self_match]
        columns = columns[not_self_match]

        affected_queries = query_indices[np.unique(rows)]
        existing_rows, ranks = np.nonzero(self._filled[affected_queries])
        hit_queries = np.concatenate(
            [affected_queries[existing_rows], query_indices[rows]]
        )
        ids = np.concatenate(
            [self._ids[affected_queries[existing_rows], ranks], ids[columns]]
        )
        scores = np.concatenate(
            [
                self._scores[affected_queries[existing_rows], ranks],
                scores[rows, columns],
            ]
        )
        order = np.lexsort((ids, ~scores, hit_queries))
        hit_queries = hit_queries[order]
        ranks = np.arange(len(hit_queries)) - np.searchsorted(hit_queries, hit_queries)
        order = order[ranks < k]
        hit_queries = hit_queries[ranks < k]
        ranks = ranks[ranks < k]
        self._ids[hit_queries, ranks], self._scores[hit_queries, ranks] = (
            ids[order],
            scores[order],
        )
        self._filled[hit_queries, ranks] = True
        self.kth[hit_queries[ranks == k - 1]] = scores[order[ranks == k - 1]]

    def hits(self) -> pa.Table:
        """Return the current hits as an Arrow table."""
        hit_queries, ranks = np.nonzero(self._filled)
        columns = [
            self.query_ids[hit_queries],
            self._ids[hit_queries, ranks],
            self._scores[hit_queries, ranks],
        ]
        return pa.table(columns, ["query_id", "vec_id", "score"])


def search_tree(
    tree: KDTree,
    points: np.ndarray,
    ids: np.ndarray,
    queries: np.ndarray,
    top_hits: TopKHits,
) -> None:
    """Run a best-first branch-and-bound search for all queries at once, updating ``top_hits``.

    A node's scores are bounded above by the bounding box corner in the query's direction. A branch
    is pruned for a query as soon as that bound falls below the query's k-th score.
    """
    sign_split_queries = np.hstack([np.maximum(queries, 0), np.minimum(queries, 0)])
    heap, tiebreaker = [], count()

    def enqueue(nodes: tuple[KDTree, ...], query_indices: np.ndarray) -> None:
        corners = np.array([np.concatenate([node.high, node.low]) for node in nodes])
        for node, bounds in zip(
            nodes, _compute_inner_products(sign_split_queries[query_indices], corners).T
        ):
            heapq.heappush(
                heap, (-bounds.mean(), next(tiebreaker), node, query_indices, bounds)
            )

    enqueue((tree,), np.arange(len(queries)))
    while heap:
        _, _, node, query_indices, bounds = heapq.heappop(heap)
        query_indices = query_indices[bounds >= top_hits.kth[query_indices]]
        if len(query_indices) and node.halves:
            enqueue(node.halves, query_indices)
        elif len(query_indices):
            top_hits.offer(
                query_indices,
                ids[node.rows],
                _compute_inner_products(queries[query_indices], points[node.rows]),
            )


def _search_shard(
    query_block: pa.Table, shard: pa.Table, k: int, leaf_size: int
) -> pa.Table:
    top_hits = TopKHits(
        query_block["vec_id"].to_numpy(),
        query_block["kth"].fill_null(_INT64_INFO.min).to_numpy(),
        k,
    )
    if len(query_block) and len(shard):
        vectors = pa.concat_arrays(
            [*query_block["vector"].chunks, *shard["vector"].chunks]
        )
        queries, points = np.split(_to_exact_matrix(vectors), [len(query_block)])
        tree = KDTree.build(points, np.arange(len(points)), leaf_size)
        search_tree(tree, points, shard["vec_id"].to_numpy(), queries, top_hits)
    return top_hits.hits()


def _to_exact_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Build a zero-padded matrix of float64 if all inner products stay exact, else of Python ints."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), max(lengths.max(), 1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    max_abs = max(int(matrix.max()), -int(matrix.min()))
    return matrix.astype(np.float64 if max_abs**2 * matrix.shape[1] < 2**53 else object)


def _compute_inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    products = left @ right.T
    if products.dtype == object:
        products = products.clip(_INT64_INFO.min, _INT64_INFO.max)
    return products.astype(np.int64)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    df = df.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"))
    return df.filter(
        F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )


def _explode_range(size: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(size - 1)))


def _rank_top_k(hits: DataFrame, k: int) -> DataFrame:
    # Spark applies the limit within each task too, before the hits are shuffled.
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )
