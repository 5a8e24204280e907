"""Operations on time series with one row per asset and quarter-hour."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterwatt.functions.frames import rank_top_n, union_by_name

# The key of every per-asset series. The asset comes first because each message or file holds one
# asset's quarter-hours in order, which makes sorting by this key cheap.
ASSET_QUARTER_KEY = ("asset_id", "delivery_start")

NUM_TOP_ASSETS = 4


def join_series(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join two series on asset and quarter-hour, forcing a sort-merge join.

    The planner estimates a decoded series' size from its compressed source messages and would
    otherwise broadcast millions of rows. Series are built by grouping on the join key, so they are
    usually already partitioned by it.
    """
    return left.join(right.hint("merge"), list(ASSET_QUARTER_KEY), how)


def align_series(*series: DataFrame) -> DataFrame:
    """Combine series as chained full outer joins would, with at most one shuffle and no sort."""
    unioned = union_by_name(*series)
    aggregates = [
        F.max(name).alias(name)
        for name in unioned.columns
        if name not in ASSET_QUARTER_KEY
    ]
    return unioned.groupBy(*ASSET_QUARTER_KEY).agg(*aggregates)


def aggregate_assets_and_portfolio(series: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate per asset and per quarter-hour in one pass; ``is_portfolio`` marks the latter."""
    grouped = series.groupingSets(
        [["asset_id"], ["delivery_start"]], *ASSET_QUARTER_KEY
    )
    return grouped.agg((F.grouping("asset_id") == 1).alias("is_portfolio"), *aggregates)


def get_top_asset_curves(
    series: DataFrame, value_col: str, k: int = NUM_TOP_ASSETS
) -> DataFrame:
    """Return all rows for the ``k`` assets with the highest mean ``value_col``.

    Means are compared at six decimals with asset id as the tiebreaker, so floating-point summation
    order does not affect the ranking. The series is read twice and should be materialized.
    """
    means = series.groupBy("asset_id").agg(F.avg(value_col).alias("mean_kw"))
    top_assets = rank_top_n(
        means, [-F.round("mean_kw", 6), "asset_id"], k, "asset_rank"
    )
    return series.join(F.broadcast(top_assets), "asset_id").select(
        "asset_rank", "asset_id", "mean_kw", "delivery_start", value_col
    )
