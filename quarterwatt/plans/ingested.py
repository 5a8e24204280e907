"""Write and read the time series as typed tables partitioned by local delivery date.

Raw feeds are in arrival order and a late message can contain any date, so they require a full
scan. After ingestion, a run for one day or month reads only the matching partitions.
"""

from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarterwatt.functions.frames import repartition_by_keys, estimate_num_partitions
from quarterwatt.functions.periods import ALL_DATES, Period
from quarterwatt.functions.timegrid import delivery_date
from quarterwatt.operators import forecasts, measurements
from quarterwatt.operators.series import ASSET_QUARTER_KEY
from quarterwatt.plans import digests
from quarterwatt.plans.datasets import FEED_CHECKS, Datasets
from quarterwatt.sources import grid_operator, regulator, trade_feed
from quarterwatt.sources.forecast_feed import decode_points
from quarterwatt.sources.live_feed import decode_readings
from quarterwatt.sources.quarantine import (
    is_valid,
    quarantine,
    with_reject_column,
    extract_rejected_messages,
    with_status,
)
from quarterwatt.sources.tables import SCHEMAS
from quarterwatt.storage import outputs, paths
from quarterwatt.storage.workspace import materialize, run_concurrently

FOLDER = "ingest"
_ASSET_IDS = "live_asset_ids"
_POINT_FIELDS = "message_id bigint, point_no int, asset_id string"
_START_FIELD = "delivery_start timestamp_ntz"


@dataclass(frozen=True)
class SeriesSpec:
    """Specification for building a dataset from the validated rows of a source table.

    ``time`` is the timestamp column that determines the delivery date. Rows that are still
    ``in_arrival_order`` span few dates per task, so they are written without a shuffle.
    """

    source: str
    schema: str
    decode: Callable[[DataFrame], DataFrame]
    time: str = "delivery_start"
    in_arrival_order: bool = False


def _num_grid_partitions(*dfs: DataFrame) -> int:
    """Double the partition estimate: quarter-hour series repeat timestamps and compress better."""
    return 2 * estimate_num_partitions(*dfs)


def _get_binding_meter_values(checked: DataFrame) -> DataFrame:
    # Corrections are rare, so sorting a whole split before the shuffle would remove few rows.
    candidates = grid_operator.build_meter_candidates(checked)
    candidates = repartition_by_keys(
        candidates, _num_grid_partitions(checked), *grid_operator.METER_QUARTER_KEY
    )
    return grid_operator.extract_meter_values(
        grid_operator.merge_meter_candidates(candidates)
    )


def _deduplicate_valid_trades(checked: DataFrame) -> DataFrame:
    return trade_feed.repartition_by_trade(
        checked.filter(is_valid()).drop("status")
    ).distinct()


def _drop_undated_rows(checked: DataFrame) -> DataFrame:
    return checked.filter(F.isnotnull("delivery_start"))


# Validated and deduplicated series.
CLEAN_SERIES = {
    "live_readings": SeriesSpec(
        "live_messages",
        f"{_POINT_FIELDS}, measured_at timestamp_ntz, kw double",
        decode_readings,
        time="measured_at",
        in_arrival_order=True,
    ),
    "forecast_points": SeriesSpec(
        "forecast_messages",
        f"{_POINT_FIELDS}, version timestamp_ntz, {_START_FIELD}, value_kw double",
        decode_points,
        in_arrival_order=True,
    ),
    "final_production_upsert": SeriesSpec(
        "final_production",
        f"metering_point_id string, {_START_FIELD}, final_kw double, issued_on date, files bigint",
        _get_binding_meter_values,
    ),
    "redispatch_flag_series": SeriesSpec(
        "redispatch_flags",
        f"metering_point_id string, {_START_FIELD}, redispatched boolean",
        grid_operator.flag_series,
    ),
    "compensation_price_series": SeriesSpec(
        "compensation_prices",
        f"{_START_FIELD}, price_eur_mwh double",
        grid_operator.compensation_series,
    ),
    "imbalance_price_series": SeriesSpec(
        "imbalance_prices",
        f"""{_START_FIELD}, delivery_end timestamp_ntz, short_price double, long_price double,
        price_kind string""",
        regulator.imbalance_series,
    ),
    "private_trades": SeriesSpec(
        "private_trades", SCHEMAS["private_trades"], _deduplicate_valid_trades
    ),
    "public_trades": SeriesSpec(
        "public_trades", SCHEMAS["public_trades"], _deduplicate_valid_trades
    ),
}

# The trading desk report and flat-rate invoices use rows as delivered, without deduplication.
SERIES = CLEAN_SERIES | {
    "listed_trades": SeriesSpec(
        "private_trades", SCHEMAS["private_trades"], _drop_undated_rows
    ),
    "redispatch_events": SeriesSpec(
        "redispatch_events", SCHEMAS["redispatch_events"], _drop_undated_rows
    ),
}


class IngestedDatasets(Datasets):
    """Datasets that read their time series from ``<ingest_dir>/ingest`` instead of raw feeds."""

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        ingest_dir: str,
        period: Period = ALL_DATES,
    ):
        super().__init__(spark, input_dir, period)
        self.folder = paths.join(ingest_dir, FOLDER)

    def ingest(self, datasets: Collection[str]) -> None:
        """Ingest the given ``SERIES`` datasets for the period, parsing each raw feed once.

        Date partitions are overwritten in full, so this is idempotent. A date that is no longer in
        the input is cleared only if the period is bounded and includes it.
        """
        by_source: dict[str, list[str]] = {}
        for dataset in datasets:
            by_source.setdefault(SERIES[dataset].source, []).append(dataset)
        with outputs.unsorted_writes(self.spark):
            run_concurrently(
                self.spark,
                *(partial(self._ingest, *feed) for feed in by_source.items()),
            )

    def stored(self, dataset: str) -> DataFrame:
        """Read an ingested ``SERIES`` dataset for the period, including ``delivery_date``."""
        spec = SERIES[dataset]
        table_path = paths.join(self.folder, dataset)
        # A source's quarantine output is written last, so it serves as a completion marker.
        marker_path = paths.join(self.folder, "quarantine", spec.source)
        outputs.require_output(self.spark, marker_path, "source ingest")
        schema = f"{spec.schema}, delivery_date date"
        return outputs.read_period(
            self.spark, table_path, schema, "delivery_date", self.period
        )

    @cached_property
    def live_asset_ids(self) -> DataFrame:
        table_path = paths.join(self.folder, _ASSET_IDS)
        return self.spark.read.schema("asset_id string").parquet(table_path)

    @cached_property
    def readings(self) -> DataFrame:
        return self._undated("live_readings")

    @cached_property
    def measured(self) -> DataFrame:
        # Aggregate before repartitioning, since the number of readings per asset is unbounded.
        return self.by_quarter(measurements.compute_quarter_hour_means(self.readings))

    @cached_property
    def forecast_points(self) -> DataFrame:
        return self._undated("forecast_points")

    @cached_property
    def spread_points(self) -> DataFrame:
        """Forecast points, repartitioned with ``by_quarter`` unless they fit in one partition.

        Selecting the latest forecast sorts all points in a partition. Each point takes only a few
        bytes in Parquet, so a full input split contains too many for one task to sort.
        """
        points = self.forecast_points
        return (
            self.by_quarter(points) if estimate_num_partitions(points) > 1 else points
        )

    @cached_property
    def latest_forecast(self) -> DataFrame:
        return forecasts.latest_forecast(self.spread_points)

    @cached_property
    def meter_values(self) -> DataFrame:
        return self._undated("final_production_upsert").drop("issued_on", "files")

    @cached_property
    def flags(self) -> DataFrame:
        return self._undated("redispatch_flag_series")

    @cached_property
    def compensation_prices(self) -> DataFrame:
        return self._undated("compensation_price_series")

    @cached_property
    def imbalance_prices(self) -> DataFrame:
        return self._undated("imbalance_price_series")

    @cached_property
    def events(self) -> DataFrame:
        return self._undated("redispatch_events")

    @cached_property
    def listed_trades(self) -> DataFrame:
        return self._undated("listed_trades")

    @cached_property
    def own_trades(self) -> DataFrame:
        return trade_feed.filter_valid_rows(self._undated("private_trades"))

    @cached_property
    def public_trades(self) -> DataFrame:
        return trade_feed.filter_valid_rows(self._undated("public_trades"))

    @cached_property
    def forecast_and_measured(self) -> tuple[DataFrame, DataFrame]:
        return self.asset_forecast, self.measured

    def by_quarter(self, df: DataFrame) -> DataFrame:
        """Repartition by asset and quarter-hour, scaling partitions with the period's data size."""
        return repartition_by_keys(df, self._quarter_tasks, *ASSET_QUARTER_KEY)

    @cached_property
    def _quarter_tasks(self) -> int:
        """Partition count shared by all series, so they can be joined without another shuffle."""
        grid_partitions = _num_grid_partitions(
            self.forecast_points, self.meter_values, self.flags
        )
        return max(grid_partitions, estimate_num_partitions(self.readings))

    def _undated(self, dataset: str) -> DataFrame:
        return self.stored(dataset).drop("delivery_date")

    def _ingest(self, source: str, datasets: list[str]) -> None:
        checked = self._checked_once(source)
        for dataset in datasets:
            spec = SERIES[dataset]
            columns = StructType.fromDDL(spec.schema).names
            period_df = self.period.select(spec.decode(checked), spec.time)
            outputs.refresh_partitions(
                period_df.select(*columns, delivery_date(spec.time)),
                paths.join(self.folder, dataset),
                "delivery_date",
                is_due=lambda name: self.period.is_limited
                and self.period.covers_partition(name),
                gather=not spec.in_arrival_order,
            )
        if source == "live_messages":
            asset_ids = digests.extract_asset_ids(checked)
            outputs.write_parquet(asset_ids, paths.join(self.folder, _ASSET_IDS))
        quarantine_input = (
            extract_rejected_messages(checked)
            if "reject" in checked.columns
            else checked
        )
        quarantine(quarantine_input, source, self.folder)

    def _checked_once(self, source: str) -> DataFrame:
        """Return a source table with validation statuses, materialized if parsing is expensive."""
        if source not in FEED_CHECKS:
            reject_conditions = {"bad_time": F.isnull("delivery_start")}
            return with_status(self.optional_table(source), reject_conditions)
        checked = self.checked(source)
        if "payload" in checked.columns:
            return materialize(with_reject_column(checked), source)
        return materialize(checked, source) if source == "final_production" else checked


def load_datasets(
    spark: SparkSession, input_dir: str, ingest_dir: str | None, period: Period
) -> Datasets:
    """Load the period's datasets from ``ingest_dir`` if given, otherwise from the raw input."""
    if ingest_dir is None:
        return Datasets(spark, input_dir, period)
    return IngestedDatasets(spark, input_dir, ingest_dir, period)
