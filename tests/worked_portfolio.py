"""A synthetic portfolio small enough to calculate every expected result by hand.

Times are minutes after noon UTC, which is 13:00 local time.

| Asset | Time | Latest (tradeable) forecast | Measured | Meter | Curtailed  |
|-------|------|-----------------------------|----------|-------|------------|
| WND-1 |    0 | 8000 (4000)                 | 4000     | 5000  |            |
| WND-1 |   15 | 2000 (2000)                 | 6000     |       | yes        |
| WND-1 |   30 |                             |          |       | yes        |
| WND-1 |   45 |                             |          |       | withdrawn  |
| WND-1 |   60 |                             |          |       | yes        |
| SOL-2 |    0 | -400 (-400)                 | too few  | 2000  |            |
| SOL-2 |   60 |                             | 800      |       |            |
| X-4   |    0 | 1200                        |          |       |            |

WND-3 has master data but no forecasts or readings, and X-4 is missing from the technical snapshots.
The company has sold 4 MW for the hour at 200 EUR/MWh. The market price is the same, except for -10
at minute 15.
"""

from datetime import date

from tests.builders import (
    NAN,
    NOON,
    at,
    make_contract_record,
    make_flag_record,
    make_forecast_payload,
    make_live_payload,
    messages,
    make_meter_record,
    make_technical_record,
    make_trade,
)

DAY, MARCH = date(2025, 3, 29), date(2025, 3, 1)


def build_example_portfolio() -> dict[str, list[tuple]]:
    """Return the rows of each input table, keyed by table name."""
    solar_forecast = make_forecast_payload("SOL-2", at(-15), [(NOON, -400)])
    sell_trade = make_trade(1, "SELL", 4.0, 200.0, minutes=60)
    imbalance_price = ("29.03.2025", "UTC", "12:00", "12:15", "", "", "", "80", "-10")
    solar_terms = {
        "asset_id": "SOL-2",
        "metering_point_id": "MP-2",
        "contract_begin": DAY,
    }
    expired_terms = {
        "asset_id": "WND-3",
        "metering_point_id": "MP-3",
        "contract_end": date(2025, 3, 28),
    }
    return {
        "forecast_messages": messages(
            [
                make_forecast_payload("WND-1", at(-60), [(NOON, 4000), (at(15), 3000)]),
                make_forecast_payload("WND-1", NOON, [(NOON, 8000), (at(15), 2000)]),
                solar_forecast,
                solar_forecast,
                make_forecast_payload("X-4", NOON, [(NOON, 1200)]),
            ]
        ),
        "live_messages": messages(
            [
                make_live_payload(
                    "WND-1", [(NOON, 4000), (at(1), 4000), (at(14.99), 4000)]
                ),
                make_live_payload(
                    "WND-1", [(at(15), 5000), (at(16), 6000), (at(17), 7000)]
                ),
                make_live_payload(
                    "SOL-2", [(NOON, 9), (at(1), 9), *[(at(60), 800)] * 3]
                ),
                "",
            ]
        ),
        "technical_assets": [
            make_technical_record("WND-1", line_no=1, capacity_kw=8000.0),
            make_technical_record("SOL-2", line_no=2, capacity_kw=2000.0),
            make_technical_record("WND-3", line_no=3, capacity_kw=1000.0),
        ],
        "asset_contracts": [
            make_contract_record("wind", line_no=1),
            make_contract_record("priceless", line_no=2, price=None, **solar_terms),
            make_contract_record("ended", line_no=3, **expired_terms),
        ],
        "final_production": [
            make_meter_record("MP-1", "20250330", NOON, 5000.0),
            make_meter_record("MP-2", "20250330", NOON, 2000.0),
        ],
        "redispatch_flags": [
            *(
                make_flag_record("MP-1", "20250330_0800", at(15 * n), 1, n)
                for n in (1, 2, 3, 4)
            ),
            make_flag_record("MP-1", "20250330_0900", at(45), 0),
        ],
        "redispatch_events": [
            ("redispatch_20250330.json", 1, "WND-1", NOON, 10.0),
            ("redispatch_20250330.json", 2, "WND-1", at(15), NAN),
            ("redispatch_20250330.json", 3, "WND-1", at(30), 10.0),
        ],
        "imbalance_prices": [
            ("imbalance_price_estimate_20250330_120000.csv", 1, *imbalance_price)
        ],
        "private_trades": [sell_trade, sell_trade, make_trade(3, "CROSS", 1.0, 20.0)],
        "public_trades": [sell_trade, make_trade(2, "BUY", 12.0, -80.0, start=at(15))],
    }
