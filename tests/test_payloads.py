"""Fuzz tests for payload validation, using Python's JSON parser as the reference.

All payloads are synthetic.
"""

import json
from random import Random

import pytest

from quarterwatt.sources import forecast_feed, live_feed
from tests.builders import NOON, make_forecast_payload, make_df, messages
from tests.comparison import assert_rows

EDGE_CASE_VALUES = [
    None,
    "",
    "7",
    "-1",
    "true",
    "[x",
    '"',
    7,
    -0.5,
    True,
    [],
    [1],
    [[]],
    {},
    {"a": "b"},
]
INSERTED_TEXT = [*'{}[],:"\\ \n-.0e', "null", "NaN", "]}", '"x":1,']


def maybe_edge_case(rng: Random, default):
    return rng.choice(EDGE_CASE_VALUES) if rng.random() < 0.12 else default


def entry(rng: Random, name: str):
    key = {
        "asset_id": maybe_edge_case(rng, f"A{name}"),
        "entity_id": maybe_edge_case(rng, f"{name}E"),
    }
    array_count = rng.choice([1, 2, 2, 3])
    values = [
        maybe_edge_case(rng, [1000, maybe_edge_case(rng, 2.5)])
        for _ in range(array_count)
    ]
    return maybe_edge_case(
        rng, {"key": maybe_edge_case(rng, key), "values": maybe_edge_case(rng, values)}
    )


def corrupt_text(rng: Random, text: str) -> str:
    split_index = rng.randrange(len(text) + 1)
    head = text[:split_index]
    tail = text[split_index:]
    inserted = rng.choice(INSERTED_TEXT)
    return rng.choice([head, head + tail[1:], head + inserted + tail, text * 2])


@pytest.fixture(scope="module")
def payloads() -> list[str]:
    rng = Random(11)
    objects = [entry(rng, str(i)) for i in range(3000)]
    lists = [[entry(rng, f"{i}-{j}") for j in range(3)] for i in range(500)]
    serialized = map(json.dumps, objects + lists)
    return [
        corrupt_text(rng, text) if rng.random() < 0.4 else text for text in serialized
    ]


def strictly_parsed(payload: str):
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        return json.loads(payload, parse_constant=reject_constant)
    except ValueError:
        return None


def is_type_or_none(value, *allowed_types: type) -> bool:
    return value is None or type(value) in allowed_types


def is_well_formed(body, id_fields=live_feed.ID_FIELDS) -> bool:
    if type(body) is not dict:
        return False
    if not (
        is_type_or_none(body.get("key"), dict)
        and is_type_or_none(body.get("values"), list)
    ):
        return False
    key = body.get("key") or {}
    arrays = body.get("values") or []
    return (
        all(is_type_or_none(key.get(field), str) for field in id_fields)
        and all(is_type_or_none(array, list) for array in arrays)
        and all(
            is_type_or_none(number, int, float)
            for array in arrays
            for number in array or []
        )
    )


def extract_asset_id(body) -> str | None:
    key = body.get("key") if type(body) is dict else None
    if type(key) is not dict:
        return None
    asset_id = (
        key.get("entity_id") if key.get("asset_id") in (None, "") else key["asset_id"]
    )
    return asset_id if asset_id and type(asset_id) is str else None


def classify_payload(payload: str) -> tuple:
    body = strictly_parsed(payload)
    if not is_well_formed(body):
        return None, "malformed" if payload.strip() else "empty", 0
    asset_id = extract_asset_id(body)
    lengths = [len(array or []) for array in body.get("values") or []]
    if not asset_id:
        return None, "no_asset", 0
    if len(lengths) < 2:
        return asset_id, "too_few_arrays", 0
    if 0 in lengths[:2]:
        return asset_id, "empty_arrays", 0
    if lengths[0] != lengths[1]:
        return asset_id, "length_mismatch", 0
    return asset_id, "ok", lengths[0]


def test_live_message_status_matches_strict_parser(spark, payloads):
    expected = [(i, *classify_payload(payload)) for i, payload in enumerate(payloads)]
    assert len({status for _, _, status, _ in expected}) == 7
    checked_df = live_feed.check_live_messages(
        make_df(spark, "live_messages", messages(payloads))
    )
    assert_rows(live_feed.build_live_message_report(checked_df), expected)


def test_malformed_forecast_detection_matches_strict_parser(spark, payloads):
    forecast_payloads = [
        payload.replace("entity_id", "type_id") for payload in payloads
    ]
    expected = [
        (i,)
        for i, payload in enumerate(forecast_payloads)
        if not is_well_formed(strictly_parsed(payload), ["asset_id", "type_id"])
    ]
    checked_df = forecast_feed.check_forecast_messages(
        make_df(spark, "forecast_messages", messages(forecast_payloads))
    )
    assert_rows(
        checked_df.filter("status = 'malformed'").select("message_id"), expected
    )


def test_rejects_envelope_injection_and_type_errors_masked_by_duplicate_keys(spark):
    def make_payload(asset_id) -> str:
        return make_forecast_payload(asset_id, NOON, [(NOON, 1)])

    def make_duplicate_key_payload(asset_id) -> str:
        return make_payload(asset_id).replace('"values"', '"z": 1, "z": 2, "values"')

    cases = {
        make_payload("a") + '],"x":[1': "malformed",
        make_payload("b") + '],"sealed":true} junk': "malformed",
        make_duplicate_key_payload(7): "malformed",
        make_duplicate_key_payload("8"): "ok",
    }
    messages_df = make_df(spark, "live_messages", messages(list(cases)))
    for check in (live_feed.check_live_messages, forecast_feed.check_forecast_messages):
        assert_rows(
            check(messages_df).select("message_id", "status"),
            list(enumerate(cases.values())),
        )
    assert_rows(live_feed.named_asset_ids(messages_df), [("8",)])


def test_extracts_asset_ids_from_otherwise_invalid_entries_and_lists(spark, payloads):
    bodies = map(strictly_parsed, payloads)
    ids = {
        extract_asset_id(item)
        for body in bodies
        for item in (body if type(body) is list else [body])
    }
    result = live_feed.named_asset_ids(
        make_df(spark, "live_messages", messages(payloads))
    )
    assert_rows(result, [(asset_id,) for asset_id in ids - {None}])


def test_entity_id_fallback_can_be_disabled(spark):
    rows = messages(['{"key": {"asset_id": "a"}}', '{"key": {"entity_id": "e"}}'])
    result = live_feed.named_asset_ids(
        make_df(spark, "live_messages", rows), ["asset_id"]
    )
    assert_rows(result, [("a",)])
