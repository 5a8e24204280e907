"""Compute the slippage of each own trade against its product's pre-trade market price.

A range join of own trades to earlier public trades would be quadratic for heavily traded products.
Instead, execution time is bucketed into slices that evenly divide the look-back. Each look-back
window consists of a suffix of one slice, a fixed number of full slices, and a prefix of another.
Prefixes and suffixes are cumulative sums within a slice, and the full slices are a rolling sum over
slice totals. The work is linear, and partitioning by slice limits skew. Sums are never subtracted,
which avoids cancellation error. The number of partitions scales with the input size.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quarterwatt.functions.frames import (
    repartition_by_keys,
    union_by_name,
    estimate_num_partitions,
)
from quarterwatt.functions.numbers import floor_divide, safe_divide, sum_columns, total
from quarterwatt.functions.timegrid import (
    HOUR,
    MILLISECOND,
    epoch_micros,
    to_micros,
    micros_between,
)
from quarterwatt.operators.market import PRODUCT_KEY
from quarterwatt.storage.workspace import materialize

LOOK_BACK = timedelta(minutes=30)

# Must divide 1000, so that a whole-millisecond look-back gives whole-microsecond slices.
_SLICES_PER_LOOK_BACK = 40
_SUM_COLUMNS = ("trades", "mw", "turnover")
_INSTANT_KEY = ["at", *PRODUCT_KEY]
_SLICE_KEY = ["slice", *PRODUCT_KEY]


def trade_slippage(
    own_trades: DataFrame, public_trades: DataFrame, look_back: timedelta = LOOK_BACK
) -> DataFrame:
    """Compute the market VWAP over ``look_back`` and the gain against it per valid own trade.

    The window includes its start and excludes the trade's execution time.
    """
    if look_back < MILLISECOND or look_back % MILLISECOND:
        raise ValueError("look_back must be a positive whole number of milliseconds")
    tasks = estimate_num_partitions(own_trades, public_trades)
    own_trades = own_trades.withColumn("at", epoch_micros("execution_time"))
    public_trades = public_trades.withColumn("at", epoch_micros("execution_time"))

    benchmark = safe_divide("turnover", "mw")
    price = F.col("price")
    price_improvement = F.when(F.col("is_sale"), price - benchmark).otherwise(
        benchmark - price
    )
    delivery_hours = micros_between("delivery_start", "delivery_end") / to_micros(HOUR)
    window_sums = _compute_window_sums(
        own_trades, public_trades, to_micros(look_back), tasks
    )
    return (
        repartition_by_keys(own_trades, tasks, *_INSTANT_KEY)
        .join(window_sums, _INSTANT_KEY)
        .select(
            "trade_id",
            F.col("trades").alias("market_trades"),
            benchmark.alias("benchmark_eur_mwh"),
            (price_improvement * F.col("volume") * delivery_hours).alias("gain_eur"),
        )
    )


def _compute_window_sums(
    own_trades: DataFrame, public_trades: DataFrame, look_back_us: int, tasks: int
) -> DataFrame:
    """Sum public trades over the ``look_back_us`` microseconds before each own trade timestamp."""
    segments = materialize(
        _with_prefix_suffix_sums(
            _aggregate_segments(own_trades, public_trades, look_back_us, tasks)
        ),
        "slippage-marks",
    )
    product_window = Window.partitionBy(*PRODUCT_KEY).orderBy("slice")
    full_slice_window = product_window.rangeBetween(1 - _SLICES_PER_LOOK_BACK, -1)
    full_slice_sums = (
        segments.filter("opens_slice")
        .select(*PRODUCT_KEY, "slice", "tail.*")
        .select(*PRODUCT_KEY, "slice", _sums_over(full_slice_window).alias("middle"))
    )

    def partial_sum(sums_col: str, window_end: Column) -> Column:
        return F.struct(window_end.alias("at"), F.col(sums_col).alias("share"))

    edge = F.col("edge")
    partial_sums = F.array(
        partial_sum("head", edge),
        partial_sum("middle", edge),
        partial_sum("tail", edge + look_back_us),
    )
    edge_sums = repartition_by_keys(
        segments.filter(edge.isNotNull()), tasks, *_SLICE_KEY
    ).join(full_slice_sums, _SLICE_KEY)
    return (
        repartition_by_keys(
            edge_sums.select(*PRODUCT_KEY, F.inline(partial_sums)), tasks, *_INSTANT_KEY
        )
        .groupBy(*_INSTANT_KEY)
        .agg(*(total(f"share.{name}").alias(name) for name in _SUM_COLUMNS))
    )


def _aggregate_segments(
    own_trades: DataFrame, public_trades: DataFrame, look_back_us: int, tasks: int
) -> DataFrame:
    """Sum public trades per segment, from one window boundary (``edge``) to the next in a slice.

    The segment before a slice's first boundary has a null ``edge``.
    """
    timestamp, volume = F.col("at"), F.col("volume")
    market_trades = public_trades.select(
        *PRODUCT_KEY,
        timestamp,
        F.lit(1).alias("trades"),
        volume.alias("mw"),
        (volume * F.col("price")).alias("turnover"),
    )
    window_edges = own_trades.select(
        *PRODUCT_KEY,
        F.explode(F.array(timestamp - look_back_us, timestamp)).alias("at"),
    )
    cumulative_window = (
        _slice_window()
        .orderBy(timestamp)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    events = union_by_name(market_trades, window_edges.withColumn("edge", timestamp))
    events = events.withColumn(
        "slice", floor_divide(timestamp, look_back_us // _SLICES_PER_LOOK_BACK)
    )
    return (
        repartition_by_keys(events, tasks, *_SLICE_KEY)
        .groupBy(*_SLICE_KEY, timestamp)
        .agg(*sum_columns(*_SUM_COLUMNS), F.max("edge").alias("edge"))
        .withColumn("edge", F.max("edge").over(cumulative_window))
        .groupBy(*_SLICE_KEY, "edge")
        .agg(*sum_columns(*_SUM_COLUMNS))
    )


def _with_prefix_suffix_sums(segments: DataFrame) -> DataFrame:
    """Compute exclusive prefix (``head``) and inclusive suffix (``tail``) sums within each slice."""
    asc_window = _slice_window().orderBy(F.asc_nulls_first("edge"))
    desc_window = _slice_window().orderBy(F.desc_nulls_last("edge"))
    prefix_window = asc_window.rowsBetween(Window.unboundedPreceding, -1)
    suffix_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return segments.select(
        "slice",
        *PRODUCT_KEY,
        "edge",
        (F.row_number().over(asc_window) == 1).alias("opens_slice"),
        _sums_over(prefix_window).alias("head"),
        _sums_over(suffix_window).alias("tail"),
    )


def _slice_window() -> WindowSpec:
    return Window.partitionBy(*_SLICE_KEY)


def _sums_over(window: WindowSpec) -> Column:
    return F.struct(*(F.sum(name).over(window).alias(name) for name in _SUM_COLUMNS))
