"""Tests for the Bloom filter against exact set membership."""

from collections import Counter
from random import Random

import pytest

from quarterwatt.llm.bloom import apply_bloom_filter
from tests.llm.corpus import table


def hashes(seed: int, count: int) -> list[int]:
    rng = Random(seed)
    return [rng.getrandbits(64) - 2**63 for _ in range(count)]


def count_bloom_matches(spark, probe_keys, build_keys, **options) -> Counter:
    probe_df, build_keys = (
        table(spark, "hash long", list(zip(keys))) for keys in (probe_keys, build_keys)
    )
    return Counter(
        row.hash
        for row in apply_bloom_filter(probe_df, "hash", build_keys, **options).collect()
    )


@pytest.mark.parametrize("max_words", [1, 7, 10_000])
def test_matches_are_never_dropped_or_duplicated_at_any_saturation(spark, max_words):
    keys = [*hashes(0, 1000), 0, -1, 2**63 - 1, -(2**63)] * 2
    assert count_bloom_matches(
        spark, [*keys, None], [*keys, None], max_words=max_words
    ) == Counter(keys)


def test_false_positive_rate_is_low_and_empty_filter_matches_nothing(spark):
    absent_keys = hashes(1, 10_000)
    assert count_bloom_matches(
        spark, absent_keys, hashes(0, 1000)
    ).total() < 0.04 * len(absent_keys)
    assert not count_bloom_matches(spark, absent_keys, [])
