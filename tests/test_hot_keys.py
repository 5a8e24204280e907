"""Check completeness with a third of all rows on one key, at sizes too large for pairwise joins."""

import pytest
from pyspark.sql import functions as F

from quarterwatt.functions.timegrid import MILLISECOND, from_epoch
from quarterwatt.operators import contracts, measurements
from quarterwatt.operators.sites import assign_sites
from quarterwatt.operators.slippage import trade_slippage
from quarterwatt.sources.trade_feed import deduplicate_valid_trades
from tests.builders import (
    NOON,
    make_contract_record,
    to_epoch_seconds,
    make_df,
    make_trade,
)
from tests.comparison import assert_rows

HOT_KEY_ROWS = 100_000
NOON_MILLIS = int(to_epoch_seconds(NOON)) * 1000
DAY_MILLIS = 86_400_000


def replicate_with_skew(df):
    """Replicate a single-row DataFrame with index ``n``, flagging the first third as ``is_hot``."""
    replicated_df = df.withColumn(
        "n", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(3 * HOT_KEY_ROWS - 1)))
    )
    return replicated_df.repartition(8).withColumn("is_hot", F.col("n") < HOT_KEY_ROWS)


@pytest.mark.parametrize("millis_apart", [0, 1])
def test_slippage_counts_all_earlier_trades_for_hot_key(spark, millis_apart):
    """Hot-key trades share one lookback window; the remaining trades are a day apart."""
    n = F.col("n")
    execution_millis = NOON_MILLIS + F.when(
        F.col("is_hot"), n * millis_apart
    ).otherwise(n * DAY_MILLIS)
    trades = replicate_with_skew(
        deduplicate_valid_trades(make_df(spark, "public_trades", [make_trade(1)]))
    ).withColumns(
        {"trade_id": n, "execution_time": from_epoch(execution_millis, MILLISECOND)}
    )
    metrics = trade_slippage(trades, trades).agg(F.count("*"), F.sum("market_trades"))
    assert_rows(
        metrics,
        [(3 * HOT_KEY_ROWS, millis_apart * HOT_KEY_ROWS * (HOT_KEY_ROWS - 1) // 2)],
    )


def test_time_weighted_means_cover_full_duration_for_hot_key(spark):
    n = F.col("n")
    readings = replicate_with_skew(spark.range(1)).select(
        F.when(F.col("is_hot"), "busy")
        .otherwise((n % 1000).cast("string"))
        .alias("asset_id"),
        from_epoch(NOON_MILLIS + n * 1000, MILLISECOND).alias("measured_at"),
        F.lit(7.0).alias("kw"),
    )
    hot_key_means = measurements.compute_time_weighted_means(readings).filter(
        F.col("asset_id") == "busy"
    )
    metrics = hot_key_means.agg(
        F.sum("covered_seconds"), F.min("weighted_kw"), F.max("weighted_kw")
    )
    assert_rows(metrics, [(HOT_KEY_ROWS - 1 + 900.0, 7.0, 7.0)])


def test_detects_all_contract_overlaps_for_hot_key(spark):
    row_id = F.col("n").cast("string")
    template_df = contracts.contract_records(
        make_df(spark, "asset_contracts", [make_contract_record("C")])
    )
    current_contracts = replicate_with_skew(template_df).withColumns(
        {
            "contract_id": row_id,
            "asset_id": F.when(F.col("is_hot"), "shared").otherwise(row_id),
        }
    )
    empty_assets = make_df(spark, "asset_id string, capacity_kw double", [])
    issues = (
        contracts.find_quality_issues(current_contracts, empty_assets)
        .groupBy("issue")
        .count()
    )
    assert_rows(
        issues, [("overlap", HOT_KEY_ROWS), ("unknown_asset", 3 * HOT_KEY_ROWS)]
    )


def test_dense_asset_cluster_forms_single_site(spark):
    """Hot-key assets fill about one square kilometre; the remaining assets have no latitude."""
    n = F.col("n")
    assets = replicate_with_skew(spark.range(1)).select(
        n.cast("string").alias("asset_id"),
        F.when(F.col("is_hot"), 52 + n / HOT_KEY_ROWS / 100).alias("latitude"),
        (13 + n % 317 / 20_000).alias("longitude"),
        F.lit(1.0).alias("capacity_kw"),
    )
    assert_rows(
        assign_sites(assets).groupBy("site_assets").count(),
        [(HOT_KEY_ROWS, HOT_KEY_ROWS), (1, 2 * HOT_KEY_ROWS)],
    )
