"""Month-end invoices based on each contract's pricing models, and the firm's monthly margin."""

from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterwatt.functions.periods import Period
from quarterwatt.operators import billing, imbalance
from quarterwatt.plans.datasets import Datasets
from quarterwatt.plans.ingested import IngestedDatasets, load_datasets
from quarterwatt.sources import grid_operator
from quarterwatt.storage import outputs, paths
from quarterwatt.storage.workspace import (
    broadcast_if_small,
    job_folder,
    materialize,
    new_temp_path,
    releases_intermediates,
    run_concurrently,
)

_INVOICED_SERIES = (
    "live_readings",
    "forecast_points",
    "final_production_upsert",
    "redispatch_flag_series",
    "compensation_price_series",
    "public_trades",
)


def infeed_payout(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the monthly payout per contract for produced energy, at a fixed or market price."""
    data = Datasets(spark, input_dir)
    return billing.compute_infeed_payout(
        _aggregate_monthly_production(data, data.estimates)
    )


def contract_fees(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the monthly service fee per contract under the three fee models."""
    data = Datasets(spark, input_dir)
    return billing.fees(_aggregate_monthly_production(data, data.estimates))


@releases_intermediates
def redispatch_payout(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the monthly compensation per contract for curtailed energy.

    Under ``<output_dir>/redispatch``, overwrites ``payouts`` (Parquet), the monthly
    ``grid_operator_claims`` (CSV) and ``uncompensated_quarter_hours`` (CSV), which lists the
    quarter-hours missing a forecast or a price.
    """
    folder = job_folder(spark, output_dir, "redispatch")
    data = Datasets(spark, input_dir)
    priced_df = billing.with_prices(data.turned_off, data.compensation_prices)
    priced_df = materialize(priced_df, "turned-off")
    monthly_df = billing.contract_months(
        priced_df, data.contracts, billing.redispatch_aggregates()
    )
    payouts = outputs.write_parquet(
        billing.redispatch_payout(monthly_df), paths.join(folder, "payouts")
    )
    claims = billing.grid_operator_claims(priced_df, data.contracts)
    gaps = billing.find_uncompensated_quarter_hours(priced_df)
    run_concurrently(
        spark,
        lambda: outputs.write_csv(claims, paths.join(folder, "grid_operator_claims")),
        lambda: outputs.write_csv(
            gaps, paths.join(folder, "uncompensated_quarter_hours")
        ),
    )
    return payouts


def grid_operator_claims(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the monthly redispatch compensation the firm can reclaim from the grid operator."""
    data = Datasets(spark, input_dir)
    priced_df = billing.with_prices(data.turned_off, data.compensation_prices)
    return billing.grid_operator_claims(priced_df, data.contracts)


@releases_intermediates
def monthly_invoice_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    months: Collection[date] | None = None,
    ingest_dir: str | None = None,
) -> DataFrame:
    """Write one invoice per contract and month, with VAT per entry, and return all stored entries.

    Maintains ``entries`` and ``incomplete`` (incomplete entries with reasons) under
    ``<output_dir>/monthly_invoices``, as Parquet partitioned by month. Recomputes and overwrites
    the given ``months``, each identified by any date within it, or by default every month in the
    input. If ``ingest_dir`` points to the output of an earlier ingest, reads only those months
    from it instead of the raw feeds.
    """
    data = load_datasets(spark, input_dir, ingest_dir, Period.of_months(months))
    invoices = materialize(
        _aggregate_invoice_months(data, data.estimates), "contract-months"
    )
    folder = job_folder(spark, output_dir, "monthly_invoices")
    return _write_invoices(invoices, folder, data.period)["entries"]


@releases_intermediates
def ingest_to_invoice_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    months: Collection[date] | None = None,
    skip_ingest: bool = False,
) -> DataFrame:
    """Ingest the feeds, build invoices from the ingested tables and list those for ``months``.

    Each invoice includes its recipient and the energy that still lacks binding meter values.
    Writes ``<output_dir>/ingest``, the outputs of ``monthly_invoice_job`` and
    ``monthly_invoices/invoice_list``. Reads and overwrites only the given ``months`` (all by
    default), each identified by any date within it. Set ``skip_ingest`` to reuse the existing
    ingested tables.
    """
    output_dir = output_dir or new_temp_path(spark, "run")
    data = IngestedDatasets(spark, input_dir, output_dir, Period.of_months(months))
    if not skip_ingest:
        data.ingest(_INVOICED_SERIES)
    invoices = _aggregate_invoice_months(
        data, data.estimates, **billing.provisional_aggregates()
    )
    invoices = materialize(invoices, "contract-months")
    invoice_list = billing.invoice_list(
        invoices, billing.build_invoice_entries(invoices)
    )
    folder = paths.join(output_dir, "monthly_invoices")
    stored_tables = _write_invoices(
        invoices, folder, data.period, invoice_list=invoice_list
    )
    return stored_tables["invoice_list"].filter(data.period.covers("invoice_month"))


def invoice_corrections(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Issue corrected invoices where late meter values change the total, and return all invoices.

    ``<output_dir>/invoice_versions`` is Parquet, partitioned by version and month. Version 1 is
    immutable and is the baseline for corrections. Version 2 holds the current total and is
    overwritten if later files change it again.
    """
    table_path = job_folder(spark, output_dir, "invoice_versions")
    v1_path, v2_path = (
        paths.join(table_path, f"version={version}") for version in (1, 2)
    )
    data = Datasets(spark, input_dir)
    meter_values = grid_operator.meter_values(
        data.meter_records, billing.first_invoice_cutoff_date()
    )
    estimates = billing.get_first_and_current_estimates(
        data.production_sources(meter_values, data.flags)
    )
    totals = billing.compute_first_and_current_totals(
        _aggregate_invoice_months(data, estimates, "is_first")
    )
    totals = materialize(totals, "invoice-totals")
    join_keys = list(billing.INVOICE_KEY)
    months = outputs.partitions_for(totals, "invoice_month")

    v1_df = billing.build_invoice_version(totals, "first_net_eur")
    new_v1_df = v1_df.join(
        outputs.read_partitions(spark, v1_path, v1_df.schema, months),
        join_keys,
        "left_anti",
    )
    outputs.append_partitioned(new_v1_df, v1_path, "invoice_month")
    issued_df = outputs.read_partitions(spark, v1_path, v1_df.schema, months)
    baseline_df = totals.join(issued_df, join_keys).withColumn(
        "first_net_eur", F.col("net_eur")
    )
    corrected_df = billing.with_corrections(baseline_df)

    v2_df = billing.build_invoice_version(
        corrected_df.filter("latest_version = 2"), "current_net_eur"
    )
    outputs.refresh_partitions(
        v2_df, v2_path, "invoice_month", lambda name: name in months
    )
    return corrected_df


def portfolio_margin(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the firm's monthly margin: trading P&L and fees less payouts and imbalance costs."""
    data = Datasets(spark, input_dir)
    estimates, prices = run_concurrently(
        spark,
        lambda: materialize(
            data.estimates.drop("data_source", "redispatched"), "estimates"
        ),
        lambda: broadcast_if_small(data.imbalance_prices, "imbalance-prices"),
    )
    costs = imbalance.compute_imbalance_costs(
        imbalance.compute_imbalance_volumes(estimates), prices
    )
    return billing.portfolio_margin(
        data.pnl, _aggregate_monthly_production(data, estimates), costs
    )


def _aggregate_monthly_production(data: Datasets, estimates: DataFrame) -> DataFrame:
    priced_df = billing.with_prices(
        estimates, broadcast_if_small(data.market_prices, "market-prices")
    )
    return billing.contract_months(
        priced_df, data.contracts, billing.production_aggregates()
    )


def _aggregate_invoice_months(
    data: Datasets, estimates: DataFrame, *by: str, **extra_aggs: Column
) -> DataFrame:
    prices = data.market_prices.join(data.compensation_prices, "delivery_start", "full")
    priced_df = billing.with_prices(estimates, broadcast_if_small(prices, "prices"))
    aggs = (
        billing.production_aggregates() | billing.redispatch_aggregates() | extra_aggs
    )
    return billing.contract_months(priced_df, data.contracts, aggs, *by)


def _write_invoices(
    invoices: DataFrame, folder: str, period: Period, **extra_tables: DataFrame
) -> dict[str, DataFrame]:
    """Overwrite the invoiced or requested month partitions and return the full tables by name."""
    spark = invoices.sparkSession
    months = outputs.partitions_for(invoices, "invoice_month")
    entries = billing.build_invoice_entries(invoices)
    tables = {
        "entries": entries.drop("reasons"),
        "incomplete": billing.find_incomplete_entries(entries),
    }
    tables |= extra_tables

    def should_refresh(partition: str) -> bool:
        return (
            period.covers_partition(partition)
            if period.is_limited
            else partition in months
        )

    def write_table(name: str) -> DataFrame:
        outputs.refresh_partitions(
            tables[name], paths.join(folder, name), "invoice_month", should_refresh
        )
        return outputs.read_partitions(
            spark, paths.join(folder, name), tables[name].schema
        )

    return dict(
        zip(
            tables,
            run_concurrently(spark, *(partial(write_table, name) for name in tables)),
        )
    )
