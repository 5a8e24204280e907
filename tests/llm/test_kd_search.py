"""Tests for k-d tree search against a brute-force reference."""

import numpy as np
import pytest

from quarterwatt.llm import kd_search
from tests.llm.corpus import table, with_conflicting_columns

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_search(queries, vectors, k):
    hits = []
    for query_id, query in queries:
        candidates = (row for row in vectors if row[0] != query_id)
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        )
        hits += [
            (query_id, n + 1, vec_id, -score)
            for n, (score, vec_id) in enumerate(scored[:k])
        ]
    return sorted(hits)


def run_kd_search(spark, queries, vectors, k, **options):
    input_dfs = (
        with_conflicting_columns(table(spark, VECTOR_SCHEMA, rows), "shard", "kth")
        for rows in (queries, vectors)
    )
    return sorted(
        map(tuple, kd_search.top_inner_products(*input_dfs, k, **options).collect())
    )


@pytest.mark.parametrize(("dimensions", "shard_size"), [(3, 200), (24, 12)])
def test_results_are_exact_across_shards_with_many_ties(spark, dimensions, shard_size):
    points = np.random.default_rng(dimensions).integers(-4, 5, (600, dimensions))
    points[::3] = points[0]
    vectors = list(enumerate(points.tolist()))
    queries = vectors[::20]
    hits = run_kd_search(
        spark, queries, vectors, 15, shard_size=shard_size, block_size=12, leaf_size=20
    )
    assert hits == brute_force_search(queries, vectors, 15)


def test_edge_case_vectors(spark):
    valid_rows = [(0, [1, 2]), (1, [2**30 + 1, 1]), (2, [-3]), (2, [-3]), (3, [])]
    valid_rows.append((4, [2**30 + 3, 0, 9]))
    invalid_rows = [(5, None), (6, [1, None]), (None, [1, 1])]
    hits = run_kd_search(
        spark, valid_rows + invalid_rows, valid_rows + invalid_rows, 20
    )
    assert hits == brute_force_search(valid_rows[:3] + valid_rows[4:], valid_rows, 20)


def test_quantize_floors_components_and_maps_non_finite_to_null(spark):
    components = [0.999, -0.001, None, float("nan"), float("-inf")]
    df = table(spark, "embedding array<float>", [(components,)])
    assert df.select(kd_search.quantize("embedding", 64)).first()[0] == [
        63,
        -1,
        *[None] * 3,
    ]


def test_empty_tables(spark):
    assert (
        run_kd_search(spark, [], [(1, [1])], 3)
        == run_kd_search(spark, [(1, [1])], [], 3)
        == []
    )


def test_bounding_boxes_and_score_threshold_prune_most_comparisons():
    rng = np.random.default_rng(0)
    points, queries = (
        rng.integers(-1000, 1000, (n, 3)).astype(float) for n in (20_000, 8)
    )
    ids = np.arange(len(points))
    tree = kd_search.KDTree.build(points, ids, leaf_size=32)

    def run_search(kth_scores):
        top_k = kd_search.TopKHits(np.full(len(queries), -1), kth_scores, k=5)
        kd_search.search_tree(tree, points, ids, queries, top_k)
        return top_k

    unbounded = run_search(np.full(len(queries), np.iinfo(np.int64).min))
    assert unbounded.kth.tolist() == np.sort(queries @ points.T)[:, -5].tolist()
    assert (
        run_search(unbounded.kth).compared
        < unbounded.compared
        < len(points) * len(queries) / 10
    )
