"""Resample irregular live readings to quarter-hour power and detect outages."""

import math
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterwatt.functions.columns import ColumnOrName, as_column
from quarterwatt.functions.labels import technology_code
from quarterwatt.functions.numbers import floor_divide, weighted_mean
from quarterwatt.functions.timegrid import (
    QUARTER_HOUR,
    SECOND,
    delivery_date,
    epoch_micros,
    floor_time,
    from_epoch,
    local_date,
    to_micros,
    micros_between,
    period_number,
)

# Minimum number of readings for a quarter-hour to count as measured.
MIN_READINGS = 3
MAX_HOLD_DURATION = timedelta(minutes=15)
OUTAGE_THRESHOLD = timedelta(minutes=30)

# Block length in hold durations. About one reading in eight is replicated to the next block.
_HOLDS_PER_BLOCK = 8


def reading_quarter() -> Column:
    """Return the start of a reading's quarter-hour as ``delivery_start``."""
    return floor_time("measured_at").alias("delivery_start")


def to_partial_totals(readings: DataFrame) -> DataFrame:
    """Project readings to the ``aggregate_readings`` schema for merging into stored totals."""
    return readings.select(
        "asset_id",
        reading_quarter(),
        F.col("kw").alias("kw_sum"),
        F.lit(1).alias("readings"),
    )


def aggregate_readings(readings: DataFrame, *group_cols: str) -> DataFrame:
    """Compute ``kw_sum`` and the ``readings`` count per asset and quarter-hour."""
    return readings.groupBy("asset_id", reading_quarter(), *group_cols).agg(
        F.sum("kw").alias("kw_sum"), F.count("kw").alias("readings")
    )


def mean_with_min_readings(
    kw_sum: ColumnOrName, reading_count: ColumnOrName, min_readings: int = MIN_READINGS
) -> Column:
    """Return the mean power of a quarter-hour, or null if it has too few readings."""
    return F.when(
        as_column(reading_count) >= min_readings, F.try_divide(kw_sum, reading_count)
    )


def compute_means_from_totals(
    totals: DataFrame, min_readings: int = MIN_READINGS
) -> DataFrame:
    """Compute mean power for the ``aggregate_readings`` rows that have enough readings."""
    return totals.select(
        "asset_id",
        technology_code("asset_id").alias("asset_type"),
        "delivery_start",
        mean_with_min_readings("kw_sum", "readings", min_readings).alias("measured_kw"),
    ).filter(F.isnotnull("measured_kw"))


def compute_quarter_hour_means(
    readings: DataFrame, min_readings: int = MIN_READINGS
) -> DataFrame:
    """Compute unweighted mean power for each asset and quarter-hour with enough readings."""
    return compute_means_from_totals(aggregate_readings(readings), min_readings)


def compute_time_weighted_means(
    readings: DataFrame, longest_hold: timedelta = MAX_HOLD_DURATION
) -> DataFrame:
    """Compute time-weighted mean power per asset and quarter-hour.

    Each reading is forward-filled until the next one, for at most ``longest_hold``. To avoid skew
    from high-volume assets, time is partitioned into blocks of a few hold durations. A reading is
    replicated to the next block if its hold can extend into it, and holds are clipped to the block.
    """
    if longest_hold <= timedelta(0):
        raise ValueError("longest_hold must be positive")
    hold_us = to_micros(longest_hold)
    quarter_us = to_micros(QUARTER_HOUR)
    block_us = quarter_us * math.ceil(_HOLDS_PER_BLOCK * hold_us / quarter_us)

    timestamp = F.col("at")
    block_start = F.col("block") * block_us
    next_timestamp = F.lead(timestamp).over(
        Window.partitionBy("block", "asset_id").orderBy(timestamp)
    )
    held_from = F.col("held_from")
    held_until = F.col("held_until")
    hold_intervals = (
        readings.groupBy("asset_id", epoch_micros("measured_at").alias("at"))
        .agg(F.avg("kw").alias("kw"))
        .withColumn(
            "block",
            F.explode(_overlapping_periods(timestamp, timestamp + hold_us, block_us)),
        )
        .withColumn("held_from", F.greatest(timestamp, block_start))
        .withColumn(
            "held_until",
            F.least(next_timestamp, timestamp + hold_us, block_start + block_us),
        )
        .filter(held_from < held_until)
    )

    quarter_start = F.col("quarter") * quarter_us
    overlap_us = F.least(held_until, quarter_start + quarter_us) - F.greatest(
        held_from, quarter_start
    )
    return (
        hold_intervals.withColumn(
            "quarter",
            F.explode(_overlapping_periods(held_from, held_until, quarter_us)),
        )
        .groupBy(
            "block",
            "asset_id",
            from_epoch("quarter", QUARTER_HOUR).alias("delivery_start"),
        )
        .agg(
            weighted_mean("kw", overlap_us).alias("weighted_kw"),
            (F.sum(overlap_us) / to_micros(SECOND)).alias("covered_seconds"),
        )
        .drop("block")
    )


def align_to_day(measured: DataFrame, target_date: date) -> DataFrame:
    """Shift a series by whole 24-hour days so that it begins on ``target_date`` in local time.

    The series is read twice and should be materialized.
    """
    shift_days = measured.agg(
        F.datediff(F.lit(target_date), local_date(F.min("delivery_start")))
    ).scalar()
    return measured.withColumn("shift_days", shift_days).select(
        "asset_id",
        (F.col("delivery_start") + F.make_dt_interval("shift_days")).alias(
            "delivery_start"
        ),
        F.col("delivery_start").alias("original_start"),
        "shift_days",
        "measured_kw",
    )


def measured_dates(measured: DataFrame) -> DataFrame:
    """Count the distinct assets and quarter-hour rows per local date."""
    return measured.groupBy(delivery_date()).agg(
        F.count_distinct("asset_id").alias("assets"),
        F.count("*").alias("quarter_hours"),
    )


def detect_outages(
    readings: DataFrame, longest_silence: timedelta = OUTAGE_THRESHOLD
) -> DataFrame:
    """Find gaps longer than ``longest_silence`` between an asset's consecutive readings.

    No such gap fits inside a period of that length, so only the first and last reading of each
    period matter. Window partitions therefore scale with the time range, not the reading count.
    """
    if longest_silence <= timedelta(0):
        raise ValueError("longest_silence must be positive")
    next_timestamp = F.lead("first_at").over(
        Window.partitionBy("asset_id").orderBy("period")
    )
    gap_us = micros_between("silent_from", "silent_until")
    return (
        readings.groupBy(
            "asset_id", period_number("measured_at", longest_silence).alias("period")
        )
        .agg(
            F.min("measured_at").alias("first_at"),
            F.max("measured_at").alias("silent_from"),
        )
        .select("asset_id", "silent_from", next_timestamp.alias("silent_until"))
        .filter(gap_us > to_micros(longest_silence))
        .withColumn("silent_seconds", gap_us / to_micros(SECOND))
    )


def _overlapping_periods(start: Column, end: Column, period_us: int) -> Column:
    """Return the indices of the periods overlapping ``[start, end)``, given in microseconds."""
    return F.sequence(floor_divide(start, period_us), floor_divide(end - 1, period_us))
