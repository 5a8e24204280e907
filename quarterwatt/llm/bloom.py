"""A Bloom filter using built-in expressions, to pre-filter a large table before a shuffle join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_HASHES_PER_WORD = 6


def apply_bloom_filter(
    df: DataFrame, hash_col: str, keys_df: DataFrame, max_words: int = 2**21
) -> DataFrame:
    """Keep rows whose 64-bit hash in ``hash_col`` is in ``keys_df``, plus a few false positives.

    Rows are never shuffled or duplicated, and nulls never match. ``keys_df`` is read twice, so it
    should be materialized. At most ``max_words`` 64-bit words are broadcast; a filter that would
    need more has a higher false positive rate, but no false negatives.
    """
    num_words = min(1 + keys_df.count() // _HASHES_PER_WORD, max_words)
    word_idx = F.pmod(F.shiftright(hash_col, 18), F.lit(num_words))
    mask = F.expr(
        " | ".join(f"shiftleft(1L, int(`{hash_col}` >> {n} & 63))" for n in (0, 6, 12))
    )
    bloom = keys_df.groupBy(word_idx.alias("filter_word")).agg(
        F.bit_or(mask).alias("filter_bits")
    )
    is_match = (word_idx == F.col("filter_word")) & (
        mask.bitwiseAND(F.col("filter_bits")) == mask
    )
    return df.join(F.broadcast(bloom), is_match, "left_semi")
