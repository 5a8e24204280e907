"""Tests for approximation error bounds and model accuracy on unseen data."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from random import Random

import numpy as np
import pytest

from quarterwatt.operators import (
    backtest,
    coverage,
    market,
    production_model,
    profile_clusters,
)
from quarterwatt.plans.forecasting.queries import approx_forecast_error_quantiles
from quarterwatt.plans.models import jobs
from quarterwatt.plans.monitoring.queries import approx_reporting_assets
from quarterwatt.plans.sql_definitions import load_definition
from quarterwatt.plans.trading.queries import approx_price_quantiles
from quarterwatt.storage.outputs import MissingOutputError
from tests.builders import (
    NOON,
    at,
    make_contract_record,
    make_forecast_payload,
    make_df,
    make_live_payload,
    messages,
    make_meter_record,
    write_tables,
)
from tests.comparison import assert_rows, collect_sorted_rows, run_sql

EXAMPLE_SCHEMA = "asset_id string, delivery_start timestamp_ntz, tradeable_kw double, final_kw double"
ASSET_SCHEMA = "asset_id string, asset_type string, capacity_kw double"


def assert_quantiles(
    estimates: list[float], values: list[float], probabilities: list[float]
) -> None:
    """Assert that each estimate occurs in `values`, with a rank error of at most 1% plus one row."""
    values, tolerance = sorted(values), 0.01 * len(values) + 1
    for estimate, probability in zip(estimates, probabilities, strict=True):
        first = bisect_left(values, estimate - 1e-9) + 1
        last = bisect_right(values, estimate + 1e-9)
        assert (
            first <= last
            and first - tolerance <= probability * len(values) <= last + tolerance
        )


def select(
    columns: str, definition: str, data_dir: str, clauses: str = ""
) -> list[tuple]:
    return run_sql(
        f"SELECT {columns} FROM ({load_definition(definition)}) {clauses}", data_dir
    )


def test_price_quantiles_are_within_rank_tolerance(spark, odd_dir):
    columns = "delivery_start, list(price_eur_mwh)"
    clauses = "WHERE feed = 'public' GROUP BY ALL"
    prices = dict(select(columns, "trades_to_quarter_hours", odd_dir, clauses))
    quantiles = collect_sorted_rows(approx_price_quantiles(spark, odd_dir))
    assert {row[:2] for row in quantiles} == {
        (start, len(values)) for start, values in prices.items()
    }
    for start, _, *estimates in quantiles:
        assert_quantiles(estimates, prices[start], [0.05, 0.5, 0.95])


def test_price_quantiles_stay_accurate_when_merging_many_sketches(spark):
    trades = spark.range(0, 200_000, numPartitions=16).selectExpr(
        f"TIMESTAMP_NTZ '{NOON}' AS delivery_start",
        f"TIMESTAMP_NTZ '{at(15)}' AS delivery_end",
        "double(id * id % 100003) AS price",
    )
    ((_, _, *estimates),) = collect_sorted_rows(market.compute_price_quantiles(trades))
    assert_quantiles(
        estimates, [n * n % 100003 for n in range(200_000)], [0.05, 0.5, 0.95]
    )


def test_forecast_error_quantiles_are_within_rank_tolerance(spark, sample_dir):
    columns = "asset_type, lead_hours, list(error_kw)"
    groups = select(columns, "forecast_errors", sample_dir, "GROUP BY ALL")
    errors = {
        (asset_type, lead, len(values)): values for asset_type, lead, values in groups
    }
    quantiles = collect_sorted_rows(approx_forecast_error_quantiles(spark, sample_dir))
    assert {row[:3] for row in quantiles} == set(errors)
    for row in quantiles:
        assert_quantiles(row[3:], errors[row[:3]], [0.1, 0.5, 0.9])


def test_reporting_asset_count_is_exact_at_low_cardinality(spark, odd_dir):
    expected = [
        row
        for grain in ("hour", "day")
        for row in select(
            f"'{grain}', date_trunc('{grain}', measured_at), count(*), count(DISTINCT asset_id)",
            "live_readings",
            odd_dir,
            "GROUP BY ALL",
        )
    ]
    assert_rows(approx_reporting_assets(spark, odd_dir), expected)


def test_reporting_asset_count_is_within_five_percent_at_high_cardinality(spark):
    readings = spark.range(300_000).selectExpr(
        "concat('WND-', id % 150000) AS asset_id",
        f"TIMESTAMP_NTZ '{NOON}' + INTERVAL 1 HOUR * (id DIV 100000) AS measured_at",
    )
    for grain, _, _, asset_count in collect_sorted_rows(
        coverage.count_reporting_assets(readings)
    ):
        assert asset_count == pytest.approx(
            {"hour": 100_000, "day": 150_000}[grain], rel=0.05
        )


def cluster(spark, profiles: dict[str, list[float]]) -> list[tuple]:
    df = spark.createDataFrame(
        list(profiles.items()), "asset_id string, profile array<double>"
    )
    members = profile_clusters.assign_clusters(df.coalesce(2).cache())
    centroids = profile_clusters.compute_centroids(members)
    return collect_sorted_rows(profile_clusters.describe_members(members, centroids))


@pytest.mark.parametrize("distinct", [1, 4, 5, 150])
def test_clustering_converges_and_groups_identical_profiles(spark, distinct):
    rng = Random(distinct)
    scales = [1000] + [1] * (distinct - 1)
    unique_profiles = [[rng.random() * scale for _ in range(24)] for scale in scales]
    profiles = {f"A{i:03d}": unique_profiles[i % distinct] for i in range(2 * distinct)}

    rows = cluster(spark, profiles)

    members = defaultdict(list)
    for asset_id, _, cluster_id, _ in rows:
        members[cluster_id].append(asset_id)
    centroids = {
        label: np.mean([profiles[a] for a in ids], axis=0)
        for label, ids in members.items()
    }
    assert len(rows) == len(profiles) and len(members) == min(4, distinct)
    assert all(label == min(assets) for label, assets in members.items())
    for asset_id, mean_load, cluster_id, distance in rows:
        profile = profiles[asset_id]
        distances = {
            label: np.linalg.norm(center - profile)
            for label, center in centroids.items()
        }
        assert mean_load == pytest.approx(np.mean(profiles[asset_id]))
        assert distance == pytest.approx(distances[cluster_id], abs=1e-9)
        assert distance <= min(distances.values()) + 1e-6


def test_clustering_raises_when_convergence_is_not_confirmed(spark, monkeypatch):
    monkeypatch.setattr(profile_clusters, "_FIRST_ITERATIONS", 1)
    monkeypatch.setattr(profile_clusters, "_MAX_ATTEMPTS", 1)
    profiles = spark.range(40).selectExpr("array(sqrt(id)) AS profile")
    with pytest.raises(RuntimeError, match="did not settle"):
        profile_clusters.assign_clusters(profiles)


def test_clustering_job_covers_assets_with_complete_profiles(
    spark, tmp_path, sample_dir
):
    hour_expr = "hour(timezone('Europe/Berlin', timezone('UTC', delivery_start)))"
    mean_load_sql = f"""
        SELECT asset_id, avg(kw / capacity_kw)
        FROM (
            SELECT asset_id, {hour_expr}, avg(measured_kw) AS kw
            FROM ({load_definition("measured_quarter_hour")}) GROUP BY ALL)
        JOIN ({load_definition("technical_latest")}) USING (asset_id)
        WHERE capacity_kw > 0 GROUP BY ALL HAVING count(*) = 24"""
    result = jobs.asset_profile_clusters(spark, sample_dir, str(tmp_path), clusters=2)
    assert_rows(
        result.select("asset_id", "mean_load"), run_sql(mean_load_sql, sample_dir)
    )
    stored = spark.read.parquet(f"{tmp_path}/cluster_profiles").collect()
    assert [len(row.mean_profile) for row in stored] == [24, 24]


@pytest.mark.parametrize(
    "job",
    [jobs.asset_profile_clusters, jobs.production_model, jobs.predicted_production],
)
def test_model_jobs_return_no_rows_for_empty_input(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()


def test_calibration_recovers_linear_fit_and_only_offsets_constant_forecast(spark):
    linear = [("line", x, 3 + 2 * x) for x in (1e6 + 0.1, 1e6 + 0.7, 2e6)]
    constant = [("flat", 0.1, 1.1), ("flat", 0.1, 3.1), ("flat", 0.1, 2.1)]
    train_df = make_df(
        spark, "asset_id string, value_kw double, measured_kw double", linear + constant
    )
    model = backtest.fit_calibration(train_df)
    expected = [("line", 2.0, 3.0, 0.0), ("flat", 1.0, 2.0, (2 / 3) ** 0.5)]
    assert_rows(
        model.select("asset_id", "slope", "intercept_kw", "rmse_after_kw"), expected
    )
    test_df = make_df(
        spark, "asset_id string, value_kw double", [("line", 10), ("new", 10)]
    )
    calibrated = backtest.apply_calibration(test_df, model).select(
        "asset_id", "calibrated_kw"
    )
    assert_rows(calibrated, [("line", 23.0), ("new", 10.0)])


@pytest.mark.parametrize("held_out_kw", [0.0, 1e6])
def test_production_model_is_robust_to_outliers_and_has_no_holdout_leakage(
    spark, held_out_kw
):
    history = [("old", at(15 * n), 100.0 + n, 0.8 * (100 + n)) for n in range(20)]
    outlier = ("old", at(-15), 100.0, -5e6)
    cases = [
        ("old", 50, 40),
        ("old", 900, 200),
        ("old", -5, 0),
        ("new", 50, 40),
        ("stray", 50, 50),
    ]
    last_day = [
        (asset, at(24 * 60), forecast, held_out_kw) for asset, forecast, _ in cases
    ]
    assets = make_df(spark, ASSET_SCHEMA, [("old", "wind", 200), ("new", "wind", None)])

    examples = make_df(spark, EXAMPLE_SCHEMA, [*history, outlier, *last_day])
    train_df, holdout_df = production_model.hold_out_last_day(examples)
    predictions = production_model.predict(
        holdout_df, production_model.fit(train_df, assets)
    )

    expected = [(asset, float(forecast), float(kw)) for asset, forecast, kw in cases]
    assert_rows(
        predictions.select("asset_id", "tradeable_kw", "predicted_kw"), expected
    )


def test_saved_production_model_outperforms_raw_forecast(spark, tmp_path, sample_dir):
    predictions = jobs.production_model(spark, sample_dir, str(tmp_path))
    date_expr = "timezone('Europe/Berlin', timezone('UTC', delivery_start))::DATE"
    baseline_sql = f"""
        WITH examples AS (
            SELECT asset_id, value_kw, final_kw, {date_expr} = max({date_expr}) OVER () AS held_out
            FROM ({load_definition("best_of_infeed_priority")})
            JOIN ({load_definition("forecast_tradeable")}) USING (asset_id, delivery_start)
            WHERE final_kw IS NOT NULL AND NOT redispatched
        ), factors AS (
            SELECT asset_id, sum(final_kw) / sum(value_kw) AS factor
            FROM examples WHERE NOT held_out GROUP BY ALL
        )
        SELECT count(*), avg(abs(greatest(value_kw * coalesce(factor, 1), 0) - final_kw))
        FROM examples LEFT JOIN factors USING (asset_id) WHERE held_out"""
    ((example_count, baseline_mae),) = run_sql(baseline_sql, sample_dir)

    (metrics,) = spark.read.json(
        f"{tmp_path}/production_model/held_out_error"
    ).collect()
    assert metrics.examples == example_count == predictions.count()
    assert metrics.model_mae_kw < min(metrics.forecast_mae_kw / 2, 1.05 * baseline_mae)
    model = spark.read.parquet(f"{tmp_path}/production_model/model")
    assert_rows(
        production_model.predict(predictions.drop("predicted_kw"), model), predictions
    )


def test_saved_models_score_new_forecasts(spark, tmp_path):
    """Metered output is half the forecast, and live readings are 3 kW above metered output."""
    history = [(at(0), 100.0), (at(15), 300.0), (at(24 * 60), 200.0)]
    readings = [(start, kw / 2 + 3) for start, kw in history] * 3
    meter_records = [
        make_meter_record("MP-1", "20250331", start, kw / 2, line_no)
        for line_no, (start, kw) in enumerate(history)
    ]
    train_dir = write_tables(
        tmp_path / "past",
        forecast_messages=messages([make_forecast_payload("WND-1", at(-15), history)]),
        live_messages=messages([make_live_payload("WND-1", readings)]),
        final_production=meter_records,
        asset_contracts=[make_contract_record("C")],
    )
    start = at(9 * 24 * 60)
    model_dir = str(tmp_path / "models")
    payloads = [
        make_forecast_payload(asset, NOON, [(start, 40.0)])
        for asset in ("WND-1", "WND-new")
    ]
    scoring_dir = write_tables(tmp_path / "later", forecast_messages=messages(payloads))
    for score in (jobs.calibrated_forecast, jobs.predicted_production):
        with pytest.raises(MissingOutputError):
            score(spark, scoring_dir, model_dir)

    jobs.forecast_calibration(spark, train_dir, model_dir)
    jobs.production_model(spark, train_dir, model_dir)

    unseen_row = ("WND-new", start, 40.0, 40.0)
    for score, kw in (
        (jobs.calibrated_forecast, 23.0),
        (jobs.predicted_production, 20.0),
    ):
        assert_rows(
            score(spark, scoring_dir, model_dir),
            [("WND-1", start, 40.0, kw), unseen_row],
        )
