"""Test plans against results calculated by hand from their written specifications."""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta

import pytest

from quarterwatt.plans.catalog import discover_plans
from tests.builders import NOON, at
from tests.comparison import assert_rows
from tests.worked_portfolio import DAY, MARCH

PLANS = discover_plans()
MIDNIGHT = at(-13 * 60)
LAST_QUARTER = at(10 * 60 + 45)
UNTIL_JULY = timedelta(days=101)
INVOICE_DATE = date(2025, 5, 2)
OWNER = "owner@plant.example"
RMSE = math.sqrt((4000**2 + 4000**2 + 800**2) / 3)

OPTIONS = {"forecast_horizons": {"horizon": timedelta(minutes=75)}}
EXPECTED_RESULTS = {
    "forecast_summary": [(2, 7.6, (7.6 + 2.0) / 2)],
    "portfolio_forecast_at_gate": [
        (NOON, 8800.0, 3, 3600.0, 2, 4000.0 + 1200.0),
        (at(15), 2000.0, 1, 2000.0, 1, 0.0),
    ],
    "forecast_error_by_lead": [
        ("WND", 0, 2, 0.0, 4000.0, 4000.0),
        ("WND", 1, 2, -1500.0, 1500.0, math.sqrt(3000**2 / 2)),
    ],
    "profile_scaled_forecast": [
        ("WND-3", NOON, "wind", 1000.0),
        ("WND-3", at(15), "wind", 250.0),
    ],
    "forecast_version_coverage": [
        ("WND-1", DAY, 96, 2, 94, 0),
        ("SOL-2", DAY, 96, 1, 95, 1),
        ("WND-3", DAY, 96, 0, 96, 0),
    ],
    "forecast_version_gaps": [
        ("WND-1", DAY, MIDNIGHT, at(-75), 48),
        ("WND-1", DAY, at(-45), at(-15), 3),
        ("WND-1", DAY, at(15), LAST_QUARTER, 43),
        ("SOL-2", DAY, MIDNIGHT, at(-30), 51),
        ("SOL-2", DAY, NOON, LAST_QUARTER, 44),
        ("WND-3", DAY, MIDNIGHT, LAST_QUARTER, 96),
    ],
    "forecast_horizons": [
        ("WND-1", DAY, 2, 1, 1.25, at(15)),
        ("SOL-2", DAY, 1, 0, 0.25, NOON),
        ("X-4", DAY, 1, 0, 0.0, NOON),
    ],
    "infeed_metrics": [
        (100 * (1 - RMSE / 3600), 2, 14_800 / 4, 8000.0, 8000.0, 14_800 / 3)
    ],
    "portfolio_best_of_infeed": [
        (NOON, 8000.0, 4000.0, 8000.0, 2),
        (at(15), 2000.0, 6000.0, 6000.0, 1),
        (at(60), 0.0, 800.0, 800.0, 1),
    ],
    "portfolio_infeed_by_type": [
        (NOON, "WND", 8000.0, 4000.0, 8000.0, 1),
        (NOON, "SOL", 0.0, 0.0, 0.0, 1),
        (NOON, "ALL", 8000.0, 4000.0, 8000.0, 2),
        *(
            (at(15), asset_type, 2000.0, 6000.0, 6000.0, 1)
            for asset_type in ("WND", "ALL")
        ),
        *((at(60), asset_type, 0.0, 800.0, 800.0, 1) for asset_type in ("SOL", "ALL")),
    ],
    "portfolio_infeed_by_source": [
        (NOON, 8200.0, 3, 7000.0, 0.0, 1200.0, 2, 0),
        (at(15), 6000.0, 1, 0.0, 6000.0, 0.0, 0, 1),
        (at(30), 0.0, 1, 0.0, 0.0, 0.0, 0, 1),
        (at(60), 800.0, 2, 0.0, 800.0, 0.0, 0, 1),
    ],
    "measured_aligned_to_day": [
        ("WND-1", NOON + UNTIL_JULY, NOON, 101, 4000.0),
        ("WND-1", at(15) + UNTIL_JULY, at(15), 101, 6000.0),
        ("SOL-2", at(60) + UNTIL_JULY, at(60), 101, 800.0),
    ],
    "measured_dates": [(DAY, 2, 3)],
    "redispatch_episodes": [
        ("WND-1", at(15), at(45), 2, 0.5, 1),
        ("WND-1", at(60), at(75), 1, 0.0, 1),
    ],
    # The mean includes the duplicate sale and the trade with an unknown side: (200 + 200 + 20) / 3.
    "mean_trade_price": [(NOON, 140.0, 3)],
    "hourly_performance": [(13, 2.5, 3.5, 140.0, 140.0), (14, 0.0, 0.2, 140.0, None)],
    "capacity_mix": [("Wind", 1, 8.0, 80.0, 3.5), ("Solar", 1, 2.0, 20.0, 0.2)],
    "production_by_asset": [
        ("Wind Farm WND-1", "Wind", 3.5),
        ("Solar Farm SOL-2", "Solar", 0.2),
    ],
    "asset_market_value": [
        (
            "WND-1",
            MARCH,
            2.75,
            1.25 * 200 - 1.5 * 10,
            235 / 2.75,
            (200 - 10 + 200) / 3,
            1.5,
        ),
        ("SOL-2", MARCH, 0.5, 100.0, 200.0, 200.0, 0.0),
        ("X-4", MARCH, 0.3, 60.0, 200.0, 200.0, 0.0),
    ],
    "vwap_spread": [
        *((at(minute), 200.0, 4.0, 200.0, 4.0, 0.0) for minute in (0, 30, 45)),
        (at(15), 200.0, 4.0, -10.0, 16.0, 210.0),
    ],
    "open_position": [
        (NOON, 3.6, 4.0, -0.4, -0.1),
        (at(15), 2.0, 4.0, -2.0, -0.5),
        *((at(minute), 0.0, 4.0, -4.0, -1.0) for minute in (30, 45)),
    ],
    # At noon, WND-1 is 0.75 MWh short at 80 EUR, and SOL-2 is 0.5 MWh long at -10 EUR.
    "imbalance_netting": [
        (NOON, 2, 1.25, -0.25, 55.0, 20.0),
        (at(15), 1, 1.0, 1.0, None, None),
    ],
    "portfolio_margin": [
        (MARCH, 800.0, 2.75 * 50, 3.45 * 2, 55.0, 800 + 6.9 - 137.5 - 55, 1)
    ],
    "simple_invoice_job": [
        ("WND-1", INVOICE_DATE, 14.0, 630.0, 28.0, 8 * 10.0, 682.0, 129.58, 811.58, 2),
        ("SOL-2", INVOICE_DATE, 0.8, 40.0, 2.0, 0.0, 38.0, 7.22, 45.22, 0),
        ("WND-3", INVOICE_DATE, *[0.0] * 7, 0),
    ],
    "invoice_totals": [(3, 856.8, 285.6)],
    "ingest_to_invoice_job": [
        (MARCH, "wind", "WND-1", OWNER, 4, 3, 2.75, 1.5, 132.0, 25.08, 157.08, False),
        (MARCH, "priceless", "SOL-2", OWNER, 2, 1, 0.7, 0.2, None, None, None, False),
    ],
    # The report values 3.7 MWh at 140 EUR, minus 1.2 MWh of imbalance at 50 EUR.
    "delivery_day_job": [(DAY, 2.4, 3.7, 3.75, 3, 1600.0, 856.8, 458.0, 55.0)],
    "production_coverage": [
        (meter_id, DAY, 96, 1, 95, MIDNIGHT) for meter_id in ("MP-1", "MP-2")
    ],
    "price_gaps": [
        (series, NOON, 2, 1.75) for series in ("compensation", "imbalance_final")
    ],
    "live_final_reconciliation": [("WND-1", DAY, 1, 1.0, 1.25, 1000.0, 1000.0, 0.8)],
    "feed_quality": [
        ("live_messages", "ok", 3, 75.0),
        ("live_messages", "empty", 1, 25.0),
        ("forecast_messages", "ok", 5, 100.0),
        ("final_production", "ok", 2, 100.0),
        ("redispatch_flags", "ok", 5, 100.0),
        ("imbalance_prices", "ok", 1, 100.0),
        ("private_trades", "ok", 2, 200 / 3),
        ("private_trades", "bad_side", 1, 100 / 3),
        ("public_trades", "ok", 2, 100.0),
    ],
}


@pytest.fixture(scope="module")
def outcomes(request, spark, worked_dir):
    """Run the selected plans concurrently; running them serially would leave most cores idle."""

    def assert_plan_result(name: str) -> None:
        assert_rows(
            PLANS[name](spark, worked_dir, **OPTIONS.get(name, {})),
            EXPECTED_RESULTS[name],
        )

    selected_tests = [
        item for item in request.session.items if "outcomes" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        item.name: pool.submit(assert_plan_result, **item.callspec.params)
        for item in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_plan_matches_hand_calculated_results(request, outcomes, name):
    outcomes[request.node.name].result()


def test_hourly_sale_price_applies_to_its_quarter_hours_and_others_use_default(
    spark, worked_dir
):
    report_df = PLANS["asset_performance_at_interval_prices"](spark, worked_dir)
    expected = [("WND-1", 3.5 * 200, 0.0), ("SOL-2", 0.2 * 50, 0.2)]
    assert_rows(
        report_df.select("asset_id", "total_revenue_eur", "default_priced_mwh"),
        expected,
    )


def test_events_missing_forecast_or_price_are_written_as_unmatched(
    spark, tmp_path, worked_dir
):
    for job in ("forecast_job", "best_of_infeed_job", "simple_invoice_job"):
        PLANS[job](spark, worked_dir, str(tmp_path))
    unmatched_df = spark.read.csv(
        f"{tmp_path}/flat_invoices/unmatched_events", header=True
    )
    expected = [("WND-1", f"2025-03-29T12:{minute}:00.000000") for minute in (15, 30)]
    assert_rows(unmatched_df.select("asset_id", "delivery_start"), expected)
