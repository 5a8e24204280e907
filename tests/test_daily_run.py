"""Tests for daily and monthly runs: partition pruning, partition overwrite and consistency."""

import re
from datetime import date

import pytest

from quarterwatt.functions.periods import Period
from quarterwatt.plans import daily_run
from quarterwatt.plans.ingested import IngestedDatasets
from quarterwatt.plans.settlement.contract_invoices import (
    ingest_to_invoice_job,
    monthly_invoice_job,
)
from quarterwatt.plans.settlement.flat_invoices import simple_invoice_job
from tests.builders import (
    NOON,
    add_file,
    at,
    make_contract_record,
    make_forecast_payload,
    make_live_payload,
    messages,
    make_meter_record,
    make_technical_record,
    make_trade,
    write_tables,
)
from tests.comparison import assert_rows, get_file_mtimes

MARCH_29 = date(2025, 3, 29)
APRIL_1 = date(2025, 4, 1)
# Local midnight on April 1, which is still March in UTC.
APRIL_START = at(2 * 24 * 60 + 10 * 60)
MASTER_DATA = {
    "technical_assets": [make_technical_record("WND-1")],
    "asset_contracts": [make_contract_record("C")],
}
# 1 and 2 MWh are forecast and produced, and are billed as 4 and 8 MWh at 43 EUR plus VAT.
EXPECTED_DAILY_ROWS = {
    MARCH_29: (MARCH_29, 1.0, 1.0, 1.0, 1, 100.0, 204.68, 100.0, None),
    APRIL_1: (APRIL_1, 2.0, 2.0, 2.0, 1, 30.0, 409.36, 60.0, None),
}


@pytest.fixture
def two_days(tmp_path) -> str:
    forecast_payload = make_forecast_payload(
        "WND-1", NOON, [(NOON, 4000), (APRIL_START, 8000)]
    )
    return write_tables(
        tmp_path / "in",
        forecast_messages=messages([forecast_payload]),
        live_messages=messages([make_live_payload("WND-1", [(NOON, 1)])]),
        private_trades=[
            make_trade(1, price=100.0),
            make_trade(2, price=30.0, start=APRIL_START),
        ],
        **MASTER_DATA,
    )


def get_partition_files(output_dir, partition: str) -> dict:
    return {
        path: mtime
        for path, mtime in get_file_mtimes(output_dir).items()
        if partition in path.parts
    }


def test_rerun_from_ingested_tables_overwrites_only_requested_date(
    spark, tmp_path, two_days
):
    output_dir = tmp_path / "out"
    assert_rows(
        daily_run.delivery_day_job(spark, two_days, str(output_dir)),
        list(EXPECTED_DAILY_ROWS.values()),
    )
    march_files = get_partition_files(output_dir, f"delivery_date={MARCH_29}")

    master_data_dir = write_tables(tmp_path / "master", **MASTER_DATA)
    april_summary = daily_run.delivery_day_job(
        spark, master_data_dir, str(output_dir), APRIL_1, skip_ingest=True
    )

    assert_rows(april_summary, [EXPECTED_DAILY_ROWS[APRIL_1]])
    assert (
        march_files
        and get_partition_files(output_dir, f"delivery_date={MARCH_29}") == march_files
    )
    assert spark.read.parquet(f"{output_dir}/days/flat_invoices").count() == 2


def test_daily_run_can_be_retried_after_failure(spark, tmp_path, two_days, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(daily_run, "_report", lambda *_: 1 / 0)
        daily_run.delivery_day_job(spark, two_days, str(tmp_path), last_date=MARCH_29)
    assert not (tmp_path / "days/summary").exists()

    summary = daily_run.delivery_day_job(
        spark, two_days, str(tmp_path), last_date=MARCH_29
    )
    assert_rows(summary, [EXPECTED_DAILY_ROWS[MARCH_29]])
    assert spark.read.parquet(f"{tmp_path}/days/asset_infeed").count() == 1


def test_monthly_invoicing_prunes_partitions_and_matches_raw_feed_results(
    spark, tmp_path, two_days, capsys
):
    output_dir = tmp_path / "out"
    ingest_to_invoice_job(spark, two_days, str(output_dir))
    march_files = get_partition_files(output_dir, "invoice_month=2025-03-01")
    add_file(
        two_days,
        "final_production",
        [make_meter_record("MP-1", "20250402", APRIL_START, 12e3)],
    )

    april_invoices = ingest_to_invoice_job(
        spark, two_days, str(output_dir), months=[APRIL_1]
    )
    expected = [(APRIL_1, 0.0, 144.0)]
    assert_rows(
        april_invoices.select("invoice_month", "provisional_mwh", "net_eur"), expected
    )
    assert (
        march_files
        and get_partition_files(output_dir, "invoice_month=2025-03-01") == march_files
    )

    master_data_dir = write_tables(tmp_path / "master", **MASTER_DATA)
    invoices_from_ingest = monthly_invoice_job(
        spark, master_data_dir, ingest_dir=str(output_dir)
    )
    assert_rows(invoices_from_ingest, monthly_invoice_job(spark, two_days))

    datasets = IngestedDatasets(
        spark, master_data_dir, str(output_dir), Period.of_months([APRIL_1])
    )
    assert all(
        f"delivery_date={APRIL_1}" in file
        for file in datasets.forecast_points.inputFiles()
    )
    datasets.forecast_points.explain("formatted")
    assert re.search(r"PartitionFilters: \[.*delivery_date", capsys.readouterr().out)


def test_flat_invoices_bill_only_requested_dates(spark, two_days):
    invoices = simple_invoice_job(
        spark, two_days, first_date=APRIL_1, last_date=APRIL_1
    )
    assert_rows(invoices.select("production_mwh"), [(8.0,)])
