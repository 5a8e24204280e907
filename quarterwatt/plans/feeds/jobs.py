"""Jobs that validate a feed, keep its valid records and quarantine the rest."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterwatt.plans.datasets import Datasets
from quarterwatt.plans.loading import NUM_LOADS, split_into_loads, unmerged_files
from quarterwatt.sources import (
    forecast_feed,
    grid_operator,
    live_feed,
    regulator,
    trade_feed,
)
from quarterwatt.sources.quarantine import (
    is_valid,
    quarantine,
    with_reject_column,
    extract_rejected_messages,
)
from quarterwatt.storage import paths
from quarterwatt.storage.merging import BY_DELIVERY_DATE, MergedTable
from quarterwatt.storage.outputs import write_parquet
from quarterwatt.storage.workspace import (
    job_folder,
    materialize,
    releases_intermediates,
    run_concurrently,
)


def live_message_validation(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each live message's status and quarantine invalid ones with their payload."""
    job_dir = job_folder(spark, output_dir, "live_validation")
    messages = with_reject_column(Datasets(spark, input_dir).live_messages)
    report = materialize(
        live_feed.build_live_message_report(messages, "reject"), "live-status"
    )
    quarantine(extract_rejected_messages(report), "live_messages", job_dir)
    return report.drop("reject")


def forecast_message_validation(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each forecast message's status and quarantine invalid ones with their payload."""
    job_dir = job_folder(spark, output_dir, "forecast_validation")
    data = Datasets(spark, input_dir)
    validated_df = materialize(
        with_reject_column(data.forecast_messages).drop("pairs"), "forecast-status"
    )
    quarantine(extract_rejected_messages(validated_df), "forecast_messages", job_dir)
    return forecast_feed.build_forecast_message_report(
        validated_df, data.known_asset_ids
    )


def trade_validation(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate and validate both trade feeds, write valid trades and quarantine the rest."""
    job_dir = job_folder(spark, output_dir, "trade_validation")
    data = Datasets(spark, input_dir)

    def validate(table_name: str) -> DataFrame:
        deduplicated_df = trade_feed.deduplicate_with_counts(data.table(table_name))
        validated_df = materialize(trade_feed.check_trades(deduplicated_df), table_name)
        valid_trades = validated_df.filter(is_valid()).drop("copies", "status")
        run_concurrently(
            spark,
            lambda: write_parquet(valid_trades, paths.join(job_dir, table_name)),
            lambda: quarantine(validated_df, table_name, job_dir),
        )
        return validated_df

    private_trades, public_trades = run_concurrently(
        spark, lambda: validate("private_trades"), lambda: validate("public_trades")
    )
    return trade_feed.union_feeds(private_trades, public_trades).select(
        "feed", "trade_id", "copies", "status"
    )


@releases_intermediates
def final_production_upsert(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    loads: int = NUM_LOADS,
) -> DataFrame:
    """Upsert meter files into ``<output_dir>/meter_values`` and return the authoritative values.

    Handles late, duplicate and out-of-order files, skipping those already merged. Invalid records
    are quarantined.
    """
    job_dir = job_folder(spark, output_dir, "meter_values")
    merge_fn = grid_operator.merge_meter_candidates
    table = MergedTable(
        spark, job_dir, grid_operator.METER_SCHEMA, BY_DELIVERY_DATE, merge_fn
    )
    data = Datasets(spark, input_dir)

    def merge_new_files() -> None:
        with unmerged_files(data.table("final_production"), job_dir) as records:
            valid_records = grid_operator.check_meter_records(records).filter(
                is_valid()
            )
            for batch in split_into_loads(
                materialize(valid_records, "meter-records"), F.col("issued_on"), loads
            ):
                table.merge(grid_operator.build_meter_candidates(batch))

    run_concurrently(
        spark,
        merge_new_files,
        lambda: quarantine(data.meter_records, "final_production", job_dir),
    )
    return grid_operator.extract_meter_values(table.read())


def redispatch_flag_series(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the current redispatch flag per metering point and quarter-hour.

    Invalid records are quarantined.
    """
    data = Datasets(spark, input_dir)
    quarantine(
        data.flag_records, "redispatch_flags", job_folder(spark, output_dir, "flags")
    )
    return data.flags


def imbalance_price_series(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert price files into ``<output_dir>/imbalance_prices`` and return the merged table.

    Final prices always take precedence over estimates. Invalid records are quarantined.
    """
    job_dir = job_folder(spark, output_dir, "imbalance_prices")
    merge_fn = regulator.merge_price_candidates
    table = MergedTable(
        spark, job_dir, regulator.PRICE_SCHEMA, BY_DELIVERY_DATE, merge_fn
    )
    data = Datasets(spark, input_dir)
    with unmerged_files(data.table("imbalance_prices"), job_dir) as records:
        table.merge(
            regulator.build_price_candidates(regulator.check_imbalance_records(records))
        )
    quarantine(data.imbalance_records, "imbalance_prices", job_dir)
    return table.read().select(*regulator.PRICE_COLUMNS)
