"""Tests for contract history, contract quality checks and clustering assets into sites."""

import math
from datetime import date, datetime
from random import Random

import pytest

from quarterwatt.operators import contracts
from quarterwatt.operators.components import connected_components
from quarterwatt.operators.sites import EARTH_RADIUS_M, assign_sites
from quarterwatt.plans.master_data.jobs import contract_history, contracts_latest
from quarterwatt.plans.master_data.queries import contracts_as_of, technical_changes
from tests.builders import (
    NAN,
    make_contract_record,
    make_df,
    make_technical_record,
    write_tables,
)
from tests.comparison import assert_rows, collect_sorted_rows

ASSET_SCHEMA = "asset_id string, latitude double, longitude double, capacity_kw double"
DEGREES_PER_METRE = math.degrees(1 / EARTH_RADIUS_M)


def test_contract_history_handles_late_and_duplicate_snapshots(spark, tmp_path):
    prices = {1: 50.0, 2: 60.0, 3: 50.0, 4: 50.0}
    for batch_id, days in enumerate([(1, 3, 4), (2, 1)]):
        records = [
            make_contract_record("C", f"2025010{day}_000000", price=prices[day])
            for day in days
        ]
        input_dir = write_tables(tmp_path / str(batch_id), asset_contracts=records)
        history = contract_history(spark, input_dir, str(tmp_path))
        latest_contracts = contracts_latest(spark, input_dir, str(tmp_path))

    jan_1, jan_2, jan_3, jan_4 = (datetime(2025, 1, day) for day in prices)
    revisions = [
        (1, jan_1, jan_2, 50.0),
        (2, jan_2, jan_3, 60.0),
        (3, jan_3, None, 50.0),
    ]
    assert_rows(
        history.select("revision", "valid_from", "valid_to", "price"), revisions
    )
    assert_rows(latest_contracts.select("snapshot_at", "price"), [(jan_4, 50.0)])


def test_contracts_as_of_ignores_later_snapshots_and_superseded_rows(spark, tmp_path):
    as_of_date = date(2025, 3, 30)
    records = [
        make_contract_record(
            "one day",
            "20250330_235959",
            contract_begin=as_of_date,
            contract_end=as_of_date,
        ),
        make_contract_record("one day", "20250331_000000", price=99.0),
        make_contract_record("cancelled", "20250101_000000"),
        make_contract_record(
            "cancelled", "20250201_000000", contract_end=date(2025, 3, 29)
        ),
        make_contract_record("undated", "20250301_000000", contract_begin=None),
    ]
    active_contracts = contracts_as_of(
        spark, write_tables(tmp_path, asset_contracts=records), as_of_date
    )
    assert_rows(active_contracts.select("contract_id", "price"), [("one day", 50.0)])


def test_detects_added_removed_and_changed_assets_between_snapshots(spark, tmp_path):
    next_snapshot = "2025-03-02T123000"
    records = [
        make_technical_record("leaves", line_no=1),
        make_technical_record("sold", line_no=2),
        make_technical_record("same", line_no=3, capacity_kw=NAN),
        make_technical_record("joins", next_snapshot, 1),
        make_technical_record("sold", next_snapshot, 2),
        make_technical_record("sold", next_snapshot, 3, owner=None),
        make_technical_record("same", next_snapshot, 4, capacity_kw=None, place=None),
    ]
    changes = technical_changes(spark, write_tables(tmp_path, technical_assets=records))
    snapshot_at = datetime(2025, 3, 2, 12, 30)
    status = "operational"
    expected = [
        (snapshot_at, "joins", "added", None, 2000.0, None, status, None, "Owner"),
        (snapshot_at, "leaves", "removed", 2000.0, None, status, None, "Owner", None),
        (snapshot_at, "sold", "changed", 2000.0, 2000.0, status, status, "Owner", None),
    ]
    assert_rows(changes, expected)


def test_contracts_overlap_only_if_they_share_a_day(spark):
    periods = {
        "long": (1, 10),
        "inside": (2, 3),
        "touching": (10, 12),
        "next": (13, 20),
        "bad": (15, 14),
    }
    records = [
        make_contract_record(
            contract_id,
            contract_begin=date(2025, 1, begin),
            contract_end=date(2025, 1, end),
        )
        for contract_id, (begin, end) in periods.items()
    ]
    current_contracts = contracts.contract_records(
        make_df(spark, "asset_contracts", records)
    )
    issues = contracts.find_quality_issues(
        current_contracts, make_df(spark, ASSET_SCHEMA, [("WND-1", 0, 0, 2000.5)])
    )
    overlaps = [
        (contract_id, "overlap") for contract_id in ("long", "inside", "touching")
    ]
    assert_rows(issues.drop("asset_id"), [*overlaps, ("bad", "bad_period")])


def test_chain_and_star_graphs_each_form_one_connected_component(spark):
    chain = [(node, node + 1) for node in range(300)]
    star = [(1000, node) for node in range(1000, 1100)]
    labels = connected_components(
        make_df(spark, "a bigint, b bigint", chain + star + [(7, 7)])
    )
    assert sorted(
        count for _, count in collect_sorted_rows(labels.groupBy("component").count())
    ) == [100, 301]


def distance_m(point_a: tuple, point_b: tuple) -> float:
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (*point_a, *point_b))
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_a - lon_b) / 2) ** 2
    lat_term = math.sin((lat_a - lat_b) / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(math.sqrt(lat_term + lon_term))


def scattered(random: Random) -> list[tuple]:
    random_points = [
        (52 + random.uniform(0, 6000) * DEGREES_PER_METRE, 13 + random.uniform(0, 0.1))
        for _ in range(180)
    ]
    antimeridian_points = [(0, 179.999), (0, -179.999), (0, 180), (0, -179.99)]
    polar_points = [(89.999, lon) for lon in (-120, 0, 120)] + [(90, 5)]
    return random_points + antimeridian_points + polar_points


def crowds(random: Random) -> list[tuple]:
    """Generate two dense clusters, each surrounded by a ring just beyond the distance threshold.

    One extra point connects the second cluster to its ring.
    """
    points = [(0, 1 + 499.9 * DEGREES_PER_METRE)]
    for lon in (0, 1):
        points += [(0, lon)] * 60
        for _ in range(150):
            angle = random.uniform(0, 2 * math.pi)
            radius = random.uniform(500.5, 520) * DEGREES_PER_METRE
            points.append((radius * math.sin(angle), lon + radius * math.cos(angle)))
    return points


@pytest.mark.parametrize("layout", [scattered, crowds])
def test_assign_sites_matches_brute_force_clustering(spark, layout):
    coordinates = {
        f"P{index:03d}": point for index, point in enumerate(layout(Random(3)))
    }
    expected, unvisited = [], set(coordinates)
    while unvisited:
        site = [unvisited.pop()]
        for member in site:
            origin = coordinates[member]
            neighbours = {
                candidate
                for candidate in unvisited
                if distance_m(origin, coordinates[candidate]) <= 500
            }
            unvisited -= neighbours
            site.extend(neighbours)
        expected += [(member, min(site), len(site), 2.0 * len(site)) for member in site]
    invalid_location_assets = [
        ("no-a", None, 13, None),
        ("no-b", None, 13, None),
        ("no-c", 52, 373, None),
    ]
    expected += [
        (asset_id, asset_id, 1, 0.0) for asset_id, *_ in invalid_location_assets
    ]

    assets = [
        (asset_id, *point, 2.0) for asset_id, point in coordinates.items()
    ] + invalid_location_assets
    assert_rows(assign_sites(make_df(spark, ASSET_SCHEMA, assets)), expected)
