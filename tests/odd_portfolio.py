"""Generate a small random portfolio with frequent ties, boundary values and invalid records.

All IDs and malformed payloads are synthetic.
"""

import json
from datetime import date, datetime, timedelta
from random import Random

from tests import builders
from tests.builders import NAN, QUARTER

ASSET_IDS = [
    "WND-1",
    "SOL-2",
    "BIO-3",
    ' WND "4", padded ',
    "SOL-5\nsecond line",
    "wnd-6\r\nü",
    "SOL-WND-7",
    "#SOL-8\\",
    "WND-😀",
    "WND-￮",
]
METERING_POINT_IDS = ["MP-1", "MP-2", "MP_3_20250101", "MP 4 ä", "MP-5", "MP-6"]

# Cover both local DST transitions, a local month end, and a session time zone DST transition.
_PERIOD_STARTS = [
    datetime(2024, 10, 26, 21, 30),
    datetime(2024, 10, 27, 0, 0),
    datetime(2025, 3, 9, 1, 30),
    datetime(2025, 3, 30, 0, 0),
    datetime(2025, 3, 31, 21, 0),
]
DELIVERY_STARTS = [
    start + step * QUARTER for start in _PERIOD_STARTS for step in range(8)
]

_MALFORMED_PAYLOADS = [
    None,
    "",
    " \t\n",
    "null",
    "17",
    "<html>timeout</html>",
    '{"key": {"asset_id": "CUT-1"}, "values": [[1, 2',
    '{"key": {"asset_id": "TAIL-1"}, "values": [[0], [0], [0], [1]]} tail',
    '{"key": {"asset_id": "TWO-1"}}, {"key": {"asset_id": "TWO-2"}}',
    "{'key': {'asset_id': 'QUOTE-1'}}",
    '[{"key": {"asset_id": "LIST-1"}}, {"key": {"asset_id": "", "entity_id": "LIST-2"}}, {}]',
    "[]",
    "{}",
    '{"key": "WND-1"}',
    '{"key": {"asset_id": 7}, "values": [[0], [0], [0], [1]]}',
    '{"key": {"asset_id": null}, "values": null}',
    '{"key": {"asset_id": "TYPE-1"}, "values": "none"}',
    '{"key": {"asset_id": "TYPE-2"}, "values": [[0], ["1"], [0], [1]]}',
    '{"key": {"asset_id": "WND-1"}}',
    '{"key": {"asset_id": "WND-1"}, "values": [[0]]}',
    '{"key": {"asset_id": "WND-1"}, "values": [null, [1], [0], [1]]}',
    '{"key": {"asset_id": "WND-1"}, "values": [[], [], [], []]}',
    '{"key": {"asset_id": "WND-1"}, "values": [[0, 1], [1], [0], [1]]}',
    '{"key": {"asset_id": "WND-1"}, "values": [[-900, 9e17], [1, 1], [null, 0], [1, 1]]}',
    '{"key": {"asset_id": "WND-1"}, "values": [[-900, 9e30], [1, 1], [9e17, 0], [1, 1]]}',
]


def generate_edge_case_portfolio(seed: int = 1) -> dict[str, list[tuple]]:
    """Return rows for all twelve input tables, keyed by table name."""
    random = Random(seed)
    private_trades, public_trades = _generate_trades(random)
    records = {
        "private_trades": private_trades,
        "public_trades": public_trades,
        "technical_assets": _generate_technical_assets(random),
        "asset_contracts": _generate_contracts(random),
        "price_overrides": _generate_contract_overrides(random),
        "final_production": _generate_meter_records(random),
        "redispatch_flags": _generate_flags(random),
        "redispatch_events": _generate_redispatch_events(random),
        "compensation_prices": _generate_compensation_prices(random),
        "imbalance_prices": _generate_imbalance_prices(random),
    }
    tables = {
        name: rows + random.choices(rows, k=len(rows) // 5)
        for name, rows in records.items()
    }
    for name, messages in (
        ("live_messages", _generate_live_messages(random)),
        ("forecast_messages", _generate_forecast_messages(random)),
    ):
        messages += random.choices(messages, k=len(messages) // 8) + [
            (builders.NOON, payload) for payload in _MALFORMED_PAYLOADS
        ]
        random.shuffle(messages)
        tables[name] = [
            (index - 20, *message) for index, message in enumerate(messages)
        ]
    for rows in tables.values():
        random.shuffle(rows)
    return tables


def _maybe_edge_case(random: Random, default, *edge_cases):
    return random.choice(edge_cases) if random.random() < 0.15 else default


def _kw(random: Random) -> float | None:
    return _maybe_edge_case(random, random.randrange(40_000) / 10, None, 0, -12.5, 1000)


def _generate_delivery_start(random: Random) -> datetime:
    offset = _maybe_edge_case(
        random, timedelta(0), timedelta(minutes=7), timedelta(seconds=1)
    )
    return random.choice(DELIVERY_STARTS) + offset


def _generate_live_messages(random: Random) -> list[tuple]:
    messages = []
    for _ in range(260):
        delivery_start = random.choice(DELIVERY_STARTS)
        offsets = [
            _maybe_edge_case(random, random.randrange(1_200_000), 0, 900_000)
            for _ in range(5)
        ]
        readings = [
            (
                _maybe_edge_case(
                    random,
                    delivery_start + timedelta(milliseconds=offset),
                    None,
                    delivery_start,
                ),
                _kw(random),
            )
            for offset in offsets
        ]
        asset_id = random.choice(ASSET_IDS[:-1] + ["WND-1"] * 3 + ["SOL-stray"])
        id_field = _maybe_edge_case(random, "asset_id", "entity_id")
        payload = builders.make_live_payload(asset_id, readings, id_field)
        messages.append(
            (
                delivery_start
                + timedelta(minutes=random.choice([20, 20, 45, 46, 3000])),
                payload,
            )
        )
    return messages


def _generate_forecast_messages(random: Random) -> list[tuple]:
    messages = []
    for _ in range(160):
        version = _generate_delivery_start(random) - random.choice([0, 0, 8]) * QUARTER
        grid_start = version.replace(minute=version.minute // 15 * 15, second=0)
        points = [
            (grid_start + random.randrange(-1, 12) * QUARTER, _kw(random))
            for _ in range(8)
        ]
        asset_id = random.choice(
            ASSET_IDS[:2] + ASSET_IDS[3:] + ["WND-1"] * 3 + ["SOL-stray"]
        )
        unit = _maybe_edge_case(random, 1, 1000)
        payload = builders.make_forecast_payload(
            asset_id, version, [*points, (version, 1.5)], unit
        )
        messages.append((version, json.dumps(json.loads(payload), ensure_ascii=False)))
    return messages


def _generate_trades(random: Random) -> tuple[list[tuple], list[tuple]]:
    def generate_trade(trade_id: int) -> tuple:
        start = random.choice([_generate_delivery_start(random), DELIVERY_STARTS[-5]])
        return builders.make_trade(
            trade_id,
            side=_maybe_edge_case(
                random, random.choice(["BUY", "Sell"]), None, "", "SELL ", 'a;"b"\nc'
            ),
            volume=_maybe_edge_case(
                random, random.randrange(1, 99) / 10, None, NAN, 0.0, -1.0
            ),
            price=_maybe_edge_case(
                random, random.randrange(-2000, 9000) / 100, None, NAN, 0.0
            ),
            start=_maybe_edge_case(random, start, start, None),
            minutes=_maybe_edge_case(random, random.choice([15, 60]), 0, 30, -15),
            executed=start
            - timedelta(
                minutes=random.randrange(-10, 200, 10), microseconds=trade_id % 2
            ),
        )

    public_trades = [generate_trade(trade_id) for trade_id in range(-50, 350)]
    private_trades = [
        _maybe_edge_case(
            random,
            row,
            generate_trade(row[0]),
            (*row[:5], 7.7, row[6]),
            (*row[:6], 7.7),
        )
        for row in public_trades
    ]
    return (
        private_trades[::3]
        + [generate_trade(trade_id) for trade_id in range(900, 910)],
        public_trades,
    )


def _generate_technical_assets(random: Random) -> list[tuple]:
    timestamps = [
        "2024-10-25T123000",
        "2025-03-09T023000",
        "2025-03-30T124500",
        "2025-03-31T000000",
    ]
    return [
        builders.make_technical_record(
            _maybe_edge_case(
                random, random.choice(ASSET_IDS + ["SOL-silent"]), None, ""
            ),
            _maybe_edge_case(
                random,
                random.choice(timestamps),
                "2025-02-30T120000",
                "2025-04-01T250000",
                "copy",
            ),
            line_no,
            _maybe_edge_case(
                random, random.choice([2000.0, 2000.0, 3500.5]), None, NAN, 0.0
            ),
            _maybe_edge_case(
                random,
                (52 + random.random() / 70, 13 + random.random() / 70),
                None,
                (91, NAN),
            ),
            _maybe_edge_case(random, "operational", "planned", None),
            _maybe_edge_case(random, "Bürgerwind eG", None, "Other"),
        )
        for line_no in range(70)
    ]


def _generate_contracts(random: Random) -> list[tuple]:
    timestamps = [
        "20241020_043000",
        "20250309_023000",
        "20250330_235959",
        "20250331_000000",
    ]
    days = [date(2020, 1, 1), date(2024, 10, 27), date(2025, 3, 30), date(2025, 4, 1)]
    fee_models = ["fixed_as_produced", "fixed_for_capacity", "percent_of_market"]
    records = []
    for line_no in range(110):
        contract_no = random.randrange(24)
        record = builders.make_contract_record(
            _maybe_edge_case(random, f"C{contract_no}", None, "", f"c{contract_no} "),
            _maybe_edge_case(
                random, random.choice(timestamps), "20251301_000000", "backup"
            ),
            line_no,
            asset_id=_maybe_edge_case(
                random, ASSET_IDS[contract_no % 9], None, "", "SOL-stray"
            ),
            metering_point_id=_maybe_edge_case(
                random, METERING_POINT_IDS[contract_no % 5], None, ""
            ),
            capacity=_maybe_edge_case(random, 2.0, None, NAN, 2000.0),
            contract_begin=_maybe_edge_case(
                random, days[contract_no // 8], None, days[3]
            ),
            contract_end=_maybe_edge_case(
                random, [None, days[2], days[3]][contract_no % 3], *days
            ),
            price_model=_maybe_edge_case(
                random, ["fixed", "market"][contract_no % 2], None, "Fixed"
            ),
            price=_maybe_edge_case(random, 61.5, None, NAN, 0.0),
            fee_model=_maybe_edge_case(
                random, fee_models[contract_no // 2 % 3], None, "percent"
            ),
            fee=_maybe_edge_case(random, 2.25, None, NAN),
            fee_percent=_maybe_edge_case(random, 3.5, None),
        )
        records.append(record)
    return records


def _generate_contract_overrides(random: Random) -> list[tuple]:
    rates = [None, NAN, 0.0, 33.33, 70.05]
    return [
        (
            f"contract_data_2025010{line_no % 3}.json",
            line_no,
            asset_id,
            *random.choices(rates, k=2),
        )
        for line_no, asset_id in enumerate(
            random.choices(ASSET_IDS[:6] + [None, "SOL-stray"], k=20)
        )
    ]


def _maybe_corrupt_record(
    random: Random, record: tuple, invalid_timestamps: list[str | None]
) -> tuple:
    file_name, line_no, timestamp, *rest = record
    name = _maybe_edge_case(
        random, file_name, file_name, f"{file_name}.bak", f"{file_name}\n"
    )
    return (
        name,
        line_no,
        _maybe_edge_case(
            random, timestamp, f" {timestamp}", f"{timestamp}\n", *invalid_timestamps
        ),
        *rest,
    )


def _generate_meter_records(random: Random) -> list[tuple]:
    issue_dates = [
        "20241028",
        "20241101",
        "20241102",
        "20250331",
        "20250401",
        "20250402",
        "20250230",
    ]
    invalid_timestamps = [
        None,
        "n/a",
        "2025-02-30 00:00:00.000000 UTC",
        "2025-03-30 00:00:00 UTC",
    ]
    records = (
        builders.make_meter_record(
            random.choice(METERING_POINT_IDS),
            random.choice(issue_dates),
            _generate_delivery_start(random),
            _maybe_edge_case(random, _kw(random), NAN, float("inf"), 1000),
            line_no,
        )
        for line_no in range(600)
    )
    return [
        _maybe_corrupt_record(random, record, invalid_timestamps) for record in records
    ]


def _generate_flags(random: Random) -> list[tuple]:
    records = (
        builders.make_flag_record(
            random.choice(METERING_POINT_IDS),
            random.choice(["20250401_0900", "20250402_0900"]),
            _generate_delivery_start(random),
            random.choice([1, 1, 1, 0, None, 2]),
            line_no,
        )
        for line_no in range(350)
    )
    return [
        _maybe_corrupt_record(random, record, [None, "2025-03-30T24:00:00Z"])
        for record in records
    ]


def _generate_redispatch_events(random: Random) -> list[tuple]:
    return [
        (
            "redispatch_20250402.json",
            line_no,
            _maybe_edge_case(random, random.choice(ASSET_IDS), None, "SOL-stray"),
            _maybe_edge_case(random, _generate_delivery_start(random), None),
            _maybe_edge_case(random, random.randrange(-500, 9000) / 100, None, NAN),
        )
        for line_no in range(80)
    ]


def _generate_compensation_prices(random: Random) -> list[tuple]:
    return [
        (
            f"redispatch_compensation_2025-04-1{line_no % 3}.csv",
            line_no,
            _maybe_edge_case(
                random,
                f"{_generate_delivery_start(random):%Y-%m-%d %H:%M:%S.%f} UTC",
                None,
                "soon",
            ),
            None,
            _maybe_edge_case(
                random,
                random.randrange(-500, 9000) / 100,
                None,
                NAN,
                float("-inf"),
                0.0,
            ),
        )
        for line_no in range(90)
    ]


def _generate_imbalance_prices(random: Random) -> list[tuple]:
    def generate_price() -> str | None:
        valid_price = f"{random.randrange(-1500, 1500)},{random.randrange(100):02d}"
        return _maybe_edge_case(
            random, valid_price, valid_price, "12", None, "N.A.", "1.203,48", "5,", " 5"
        )

    records = []
    for line_no in range(160):
        start = _generate_delivery_start(random)
        price_type = _maybe_edge_case(
            random, random.choice(["final", "estimate"]), "draft"
        )
        period_fields = (
            _maybe_edge_case(
                random, f"{start:%d.%m.%Y}", None, "30.02.2025", "1.3.2025"
            ),
            _maybe_edge_case(random, "UTC", "UTC", "CET", None),
            f"{start:%H:%M}",
            _maybe_edge_case(
                random, f"{start + QUARTER:%H:%M}", "00:00", "24:00", None
            ),
        )
        file_name = f"imbalance_price_{price_type}_2025040{line_no % 3}_120000.csv"
        records.append(
            (
                file_name,
                line_no,
                *period_fields,
                "Preis",
                price_type,
                "EUR/MWh",
                generate_price(),
                generate_price(),
            )
        )
    return records
