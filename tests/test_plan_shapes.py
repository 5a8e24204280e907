"""Tests for physical plan properties that affect scalability."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from quarterwatt.plans.catalog import discover_plans
from quarterwatt.plans.datasets import Datasets

PLANS = discover_plans()

# The JVM interprets methods above this bytecode size instead of JIT-compiling them.
MAX_JIT_METHOD_BYTES = 8000

LARGE_TABLE_PLANS = [
    "forecast_error_by_lead",
    "forecast_revisions",
    "imbalance_netting",
    "invoice_totals",
    "live_outages",
    "market_price_indices",
    "measured_time_weighted",
    "performance_rows",
    "portfolio_forecast_at_gate",
    "portfolio_infeed_by_source",
    "profile_scaled_forecast",
    "trade_feed_reconciliation",
    "trade_slippage",
    "trades_to_quarter_hours",
    "vwap_spread",
]
PLANS_WITH_IDS_AND_READINGS = [
    "asset_performance_at_interval_prices",
    "best_of_infeed_job",
    "capacity_mix",
    "hourly_performance",
    "infeed_metrics",
    "infeed_preview",
    "invoice_totals",
    "performance_report_job",
    "performance_report_text",
    "performance_rows",
    "portfolio_best_of_infeed",
    "portfolio_infeed_by_type",
    "portfolio_performance",
    "production_by_asset",
    "simple_invoice_job",
    "source_ingest_job",
    "top_assets_infeed",
]


@pytest.fixture(scope="module")
def session(spark):
    """Return a session without auto-broadcast or AQE, to mimic large input and expose full plans."""
    planning_session = spark.newSession()
    planning_session.conf.set("spark.sql.adaptive.enabled", "false")
    planning_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return planning_session


@pytest.fixture
def explain(capsys):
    def capture_plan(df, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize("name", LARGE_TABLE_PLANS)
def test_plan_avoids_cross_joins_and_python_udfs_and_fits_jit_limit(
    session, explain, sample_dir, name
):
    df = PLANS[name](session, sample_dir)
    assert not re.search("CartesianProduct|NestedLoop|Python|Arrow|Pandas", explain(df))
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", explain(df, "codegen"))
    assert max(map(int, method_sizes)) <= MAX_JIT_METHOD_BYTES


@pytest.mark.parametrize("name", ["forecast_latest", "measured_quarter_hour"])
def test_feed_is_parsed_once_and_pre_aggregated_before_shuffle(
    session, explain, sample_dir, name
):
    plan = explain(PLANS[name](session, sample_dir).where(F.col("asset_id") > "A"))
    _, before_shuffle = plan.split("Exchange")
    # A key field is reparsed to check its type only when its text resembles another JSON type.
    key_reparses = re.findall(r"RLIKE\([^ ]+, [^ ]+\) THEN NOT [\w(]*from_json\(", plan)
    assert plan.count("from_json(") - len(key_reparses) == 1
    assert "partial_" in before_shuffle


@pytest.mark.parametrize("name", PLANS_WITH_IDS_AND_READINGS)
def test_live_feed_is_scanned_once_across_all_plan_steps(
    session, explain, monkeypatch, worked_dir, name
):
    original_init = DataFrameWriter.__init__

    def explain_and_init(writer, df):
        df.explain("formatted")
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", explain_and_init)
    plans = explain(PLANS[name](session, worked_dir), "formatted")
    assert len(re.findall(r"Location: .*/live_messages\.parquet", plans)) == 1


def test_scans_prune_unused_columns(session, explain, sample_dir):
    def get_scanned_columns(name: str) -> set[str]:
        plan = explain(PLANS[name](session, sample_dir), "formatted")
        (schema,) = re.findall(r"ReadSchema: (.*)", plan)
        return set(re.findall(r"(\w+):", schema))

    assert get_scanned_columns("measured_quarter_hour") == {"payload"}
    assert get_scanned_columns("mean_trade_price") == {"delivery_start", "price"}
    assert "execution_time" not in get_scanned_columns("market_vwap")


def test_no_broadcast_hints_on_tables_that_scale_with_portfolio(
    session, explain, sample_dir
):
    datasets = Datasets(session, sample_dir)
    for df in (
        datasets.estimates,
        datasets.infeed,
        datasets.asset_dimension,
        datasets.turned_off,
    ):
        assert "Broadcast" not in explain(df)
