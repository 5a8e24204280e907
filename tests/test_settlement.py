"""Tests for invoices and imbalance costs against hand-calculated results."""

from datetime import date, datetime

import pytest

from quarterwatt.plans.settlement import contract_invoices
from quarterwatt.plans.settlement.imbalance import imbalance_cost_job
from tests.builders import (
    NOON,
    add_file,
    at,
    make_contract_record,
    make_flag_record,
    make_forecast_payload,
    messages,
    make_meter_record,
    make_trade,
    write_tables,
)
from tests.comparison import assert_rows, get_file_mtimes

MARCH, APRIL = date(2025, 3, 1), date(2025, 4, 1)
IN_APRIL = at(5 * 24 * 60)


@pytest.fixture
def plant(tmp_path) -> str:
    """Write the input tables for one plant and return their directory.

    The plant meters 1 MWh at noon, is curtailed for two quarter hours, and meters 2 MWh in April.
    """
    forecast = make_forecast_payload(
        "WND-1", NOON, [(NOON, 6000), (at(15), 2000), (IN_APRIL, 4000)]
    )
    imbalance_price = ("29.03.2025", "UTC", "12:00", "12:15", "", "", "", "80,5", "-9")
    return write_tables(
        tmp_path / "in",
        forecast_messages=messages([forecast]),
        final_production=[
            make_meter_record("MP-1", "20250330", NOON, 4000.0),
            make_meter_record("MP-1", "20250404", IN_APRIL, 8000.0),
        ],
        redispatch_flags=[
            make_flag_record("MP-1", "20250330_0900", at(15 * n), 1, n) for n in (1, 2)
        ],
        compensation_prices=[
            ("prices.csv", 1, "2025-03-29 12:15:00.000000 UTC", None, 70.0)
        ],
        imbalance_prices=[
            ("imbalance_price_estimate_20250330_120000.csv", 1, *imbalance_price)
        ],
        public_trades=[make_trade(1, price=200.0)],
        asset_contracts=[
            make_contract_record("fixed", line_no=1),
            make_contract_record(
                "market",
                line_no=2,
                price_model="market",
                fee_model="percent_of_market",
                fee_percent=5.0,
            ),
            make_contract_record(
                "priceless", line_no=3, price=None, fee_model="fixed_for_capacity"
            ),
        ],
    )


def test_invoice_amounts_follow_pricing_model_and_are_null_without_price(
    spark, tmp_path, plant
):
    entries = contract_invoices.monthly_invoice_job(spark, plant, str(tmp_path))
    amounts_by_contract = {
        "fixed": (50.0, -2.0, 35.0, 83.0),
        "market": (200.0, -10.0, 35.0, 225.0),
        "priceless": (None, -4.0, 35.0, None),
    }
    expected = [
        (contract, entry, net, net and net * 1.19)
        for contract, net_amounts in amounts_by_contract.items()
        for entry, net in zip(("infeed", "fees", "redispatch", "total"), net_amounts)
    ]
    march_entries = entries.filter(entries.invoice_month == MARCH)
    assert_rows(
        march_entries.select("contract_id", "entry", "net_eur", "gross_eur"), expected
    )
    expected_reasons = [
        ("market", "infeed", "no_market_price"),
        ("market", "fees", "no_market_price"),
        ("priceless", "infeed", "missing_price"),
    ]
    incomplete_path = f"{tmp_path}/monthly_invoices/incomplete/invoice_month={APRIL}"
    assert_rows(spark.read.parquet(incomplete_path), expected_reasons)


def test_invoice_rerun_overwrites_only_requested_month(spark, tmp_path, plant):
    contract_invoices.monthly_invoice_job(spark, plant, str(tmp_path))
    march_partition = tmp_path / f"monthly_invoices/entries/invoice_month={MARCH}"
    mtimes_before = get_file_mtimes(march_partition)
    names = ("fixed", "market", "priceless")
    corrected = [
        make_contract_record(name, "20250501_043000", line)
        for line, name in enumerate(names)
    ]
    add_file(plant, "asset_contracts", corrected)

    months = [date(2025, 4, 30)]
    entries = contract_invoices.monthly_invoice_job(spark, plant, str(tmp_path), months)

    totals = entries.filter(f"entry = 'total' AND invoice_month = DATE '{APRIL}'")
    assert_rows(
        totals.select("contract_id", "net_eur"), [(name, 96.0) for name in names]
    )
    assert get_file_mtimes(march_partition) == mtimes_before
    incomplete = spark.read.parquet(f"{tmp_path}/monthly_invoices/incomplete")
    assert_rows(incomplete.select("invoice_month").distinct(), [(MARCH,)])


def test_late_meter_value_adds_second_invoice_version_idempotently(
    spark, tmp_path, plant
):
    table_path = tmp_path / "invoice_versions"
    contract_invoices.invoice_corrections(spark, plant, str(tmp_path))
    mtimes_before = get_file_mtimes(table_path)
    add_file(
        plant, "final_production", [make_meter_record("MP-1", "20250402", NOON, 8000.0)]
    )

    for _ in range(2):
        corrected = contract_invoices.invoice_corrections(spark, plant, str(tmp_path))

    expected = [
        (MARCH, "fixed", 83.0, 131.0, 2, 48 * 1.19),
        (APRIL, "fixed", 96.0, 96.0, 1, 0.0),
    ]
    assert_rows(corrected.filter("contract_id = 'fixed'"), expected)
    stored = spark.read.parquet(str(table_path)).filter("contract_id = 'fixed'")
    expected_versions = [(MARCH, 1, 83.0), (MARCH, 2, 131.0), (APRIL, 1, 96.0)]
    assert_rows(stored.select("invoice_month", "version", "net_eur"), expected_versions)
    assert mtimes_before.items() <= get_file_mtimes(table_path).items()


def test_second_late_file_updates_stored_second_version(spark, tmp_path, plant):
    for issue_date, kw in (("20250502", 12_000.0), ("20250516", 16_000.0)):
        add_file(
            plant,
            "final_production",
            [make_meter_record("MP-1", issue_date, IN_APRIL, kw)],
        )
        result = contract_invoices.invoice_corrections(spark, plant, str(tmp_path))

    invoice_filter = f"contract_id = 'fixed' AND invoice_month = DATE '{APRIL}'"
    assert_rows(
        result.filter(invoice_filter), [(APRIL, "fixed", 96.0, 192.0, 2, 96 * 1.19)]
    )
    stored = spark.read.parquet(f"{tmp_path}/invoice_versions").filter(invoice_filter)
    assert_rows(stored.select("version", "net_eur"), [(1, 96.0), (2, 192.0)])


def test_forecast_for_last_hour_of_year_9999_is_invoiced(spark, tmp_path):
    payload = make_forecast_payload(
        "WND-1", NOON, [(datetime(9999, 12, 31, 23), 4000)], unit=1000
    )
    data_dir = write_tables(
        tmp_path / "in",
        forecast_messages=messages([payload]),
        asset_contracts=[make_contract_record("C")],
    )
    totals = contract_invoices.monthly_invoice_job(spark, data_dir).filter(
        "entry = 'total'"
    )
    assert_rows(totals.selectExpr("year(invoice_month)", "net_eur"), [(10_000, 48.0)])


def test_redispatch_payout_reports_claims_and_uncompensated_intervals(
    spark, tmp_path, plant
):
    payouts = contract_invoices.redispatch_payout(spark, plant, str(tmp_path))
    assert_rows(
        payouts.filter("contract_id = 'fixed'"),
        [(MARCH, "fixed", 2, 1, 0.5, 0.0, 35.0)],
    )
    claims = spark.read.csv(f"{tmp_path}/redispatch/grid_operator_claims", header=True)
    # All three overlapping contracts are compensated, but the curtailed energy is claimed once.
    claims = claims.select("invoice_month", "claim_eur", "paid_out_eur")
    assert_rows(claims, [("2025-03-01", "35.0", "105.0")])
    uncompensated = spark.read.csv(
        f"{tmp_path}/redispatch/uncompensated_quarter_hours", header=True
    )
    assert_rows(
        uncompensated, [("WND-1", "2025-03-29T12:30:00.000000", "true", "true")]
    )


def test_shortfall_uses_short_price_and_unpriced_intervals_are_reported(
    spark, tmp_path, plant
):
    totals = imbalance_cost_job(spark, plant, str(tmp_path))
    metrics = (2, 0.5, 1.0, 40.25, 40.25, 1.0)
    assert_rows(totals, [("asset", "WND-1", *metrics), ("portfolio", "ALL", *metrics)])
    unpriced = spark.read.csv(
        f"{tmp_path}/imbalance/unpriced_quarter_hours", header=True
    )
    assert_rows(unpriced, [("2025-04-03T12:00:00.000000", "1", "1.0")])
    assert get_file_mtimes(tmp_path / "imbalance/costs/delivery_date=2025-04-03")
