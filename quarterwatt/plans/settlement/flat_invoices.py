"""Per-asset flat-rate invoices."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quarterwatt.functions.periods import Period
from quarterwatt.operators import flat_invoices
from quarterwatt.plans.datasets import Datasets
from quarterwatt.plans.handover import RUN_DATE
from quarterwatt.plans.infeed.jobs import load_or_build_infeed
from quarterwatt.storage import paths
from quarterwatt.storage.outputs import write_csv, write_json
from quarterwatt.storage.workspace import (
    job_folder,
    materialize,
    releases_intermediates,
    run_concurrently,
)


@releases_intermediates
def simple_invoice_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    invoice_date: date = RUN_DATE,
    hours_per_row: float = flat_invoices.HOURS_PER_ROW,
    first_date: date | None = None,
    last_date: date | None = None,
) -> DataFrame:
    """Write and return one invoice per asset with payout, fees, compensation and VAT.

    Reads the infeed job's output from ``output_dir``, or builds it first if ``output_dir`` is
    omitted. Overrides and redispatch events are optional. Overwrites ``invoices_json``,
    ``invoices_csv`` and ``unmatched_events`` (CSV) under ``<output_dir>/flat_invoices``. Bills
    delivery dates from ``first_date`` to ``last_date`` (all dates by default).
    """
    folder = job_folder(spark, output_dir, "flat_invoices")
    data = Datasets(spark, input_dir, Period.between(first_date, last_date))
    events = data.events
    aggregated_infeed = flat_invoices.preaggregate_infeed(
        load_or_build_infeed(data, output_dir), events
    )
    assets, infeed = run_concurrently(
        spark,
        lambda: materialize(data.asset_dimension, "assets"),
        lambda: materialize(aggregated_infeed, "condensed-infeed"),
    )
    invoices = flat_invoices.build_flat_rate_invoices(
        assets, infeed, events, invoice_date, hours_per_row
    )
    unmatched_df = flat_invoices.unmatched_events(assets, infeed, events)
    stored_invoices, _ = run_concurrently(
        spark,
        lambda: write_json(invoices, paths.join(folder, "invoices_json")),
        lambda: write_csv(unmatched_df, paths.join(folder, "unmatched_events")),
    )
    return write_csv(stored_invoices, paths.join(folder, "invoices_csv"))


def invoice_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the count, total amount and mean amount of the flat-rate invoices."""
    data = Datasets(spark, input_dir)
    assets = data.asset_dimension
    invoices = flat_invoices.build_flat_rate_invoices(
        assets, data.infeed, data.events, RUN_DATE
    )
    return flat_invoices.invoice_totals(invoices)
