"""Tests for SimHash near-duplicate grouping, validated against an all-pairs comparison."""

from itertools import combinations, product
from random import Random

import numpy as np
import pytest
import xxhash

from quarterwatt.llm import pigeonhole, simhash, union_find
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    sort_by_doc_id,
    reference_connected_components,
    table,
    with_conflicting_columns,
)


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def signed(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def test_groups_match_brute_force_connected_components(spark):
    text_gen = TextGenerator()
    originals = [text_gen.text(300) for _ in range(8)]
    texts = [
        text_gen.edited(text, edits)
        for text in originals
        for edits in (0, 0, 1, 1, 2, 3, 40)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "Two words",
        "two\n WORDS",
        "a b c d",
        text_gen.text(30_000),
    ]
    fingerprints = list(map(plain_fingerprint, texts))
    pairs = combinations(range(len(texts)), 2)
    similar_pairs = [
        (a, b) for a, b in pairs if distance(fingerprints[a], fingerprints[b]) <= 3
    ]

    rows = sort_by_doc_id(
        simhash.find_near_duplicate_groups(
            documents(spark, texts, "fingerprint", "root")
        )
    )
    assert [row.fingerprint for row in rows] == list(map(signed, fingerprints))
    expected = reference_connected_components(range(len(texts)), similar_pairs)
    assert {row.doc_id: row.component_id for row in rows} == expected
    assert any(fingerprints[a] != fingerprints[b] for a, b in similar_pairs)


@pytest.mark.parametrize(("limit", "partitions"), [(3, 2), (3, 3), (5, 4)])
def test_edges_preserve_components_for_skewed_and_correlated_fingerprints(
    spark, limit, partitions
):
    rng = Random(partitions)
    values = {rng.getrandbits(30) * (2**30 + 1) for _ in range(100)}
    values |= {2**64 - 1 - rng.getrandbits(22) for _ in range(700)}
    for value in list(values)[:300]:
        flipped_bits = rng.sample(range(64), rng.randint(1, limit + 1))
        values.add(value ^ sum(1 << bit for bit in flipped_bits))
    values = list(map(signed, values))
    similar_pairs = [
        pair for pair in combinations(values, 2) if distance(*pair) <= limit
    ]

    df = table(spark, "fingerprint long", list(zip(values)))
    edges_df = pigeonhole.find_spanning_edges(df, limit, partitions)
    assert reference_connected_components(
        values, edges_df.collect()
    ) == reference_connected_components(values, similar_pairs)


def test_dense_component_produces_far_fewer_edges_than_pairs(spark):
    values = [signed(1 << a | 1 << b) for a, b in combinations(range(64), 2)]
    df = table(spark, "fingerprint long", list(zip(values)))
    edges_df = pigeonhole.find_spanning_edges(df, 3, 2).cache()
    assert edges_df.count() < 20 * len(values)
    roots_df = union_find.find(df, "fingerprint", union_find.union(edges_df)).select(
        "root"
    )
    assert roots_df.distinct().count() == 1


def test_thresholds_minimize_cost_under_pigeonhole_constraint():
    costs = np.cumsum(
        np.random.default_rng(0).exponential(size=(3, 50, 5)) ** 3, axis=2
    )
    thresholds = pigeonhole.allocate_thresholds(costs)
    splits = [split for split in product(range(5), repeat=3) if sum(split) == 4]
    for row_costs, chosen in zip(costs.transpose(1, 0, 2), thresholds.T):
        assert tuple(chosen + 1) == min(
            splits, key=lambda split: row_costs[range(3), split].sum()
        )


def test_planner_groups_correlated_bits_and_skips_skewed_partition(spark):
    rng = Random(0)
    even_bits = int("01" * 32, 2)
    values = [
        signed(rng.getrandbits(64) & ~even_bits | even_bits * (n % 2))
        for n in range(9000)
    ]
    planner = pigeonhole.plan_probes(
        table(spark, "fingerprint long", list(zip(values))), 2, 2
    )
    assert sorted(planner.partitions[0]) == list(range(0, 64, 2))
    thresholds = pigeonhole.allocate_thresholds(planner.costs(np.array(values)))
    assert set(zip(*thresholds.tolist())) == {(-1, 2)}


def test_keeps_exactly_one_row_per_group(spark):
    text_a, text_b, text_c = (TextGenerator(seed).text(50) for seed in range(3))
    rows = [
        (5, text_a),
        (5, text_a),
        (9, text_a),
        (None, text_a),
        (None, text_b),
        (5, text_c),
    ]
    rows += [(7, None), (8, "")]
    docs = with_conflicting_columns(
        table(spark, "doc_id long, text string", rows), "row", "leader"
    )
    actual = simhash.drop_near_duplicates(docs).collect()
    expected = [(5, text_a), (None, text_b), (5, text_c), (7, None)]
    assert len(actual) == 4 and set(actual) == {
        (*row, "extra", "extra") for row in expected
    }


def test_empty_input_returns_no_groups(spark):
    assert simhash.find_near_duplicate_groups(documents(spark, [])).collect() == []
