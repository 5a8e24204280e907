"""Tests for the five batch jobs, run individually and as a pipeline, and for the CLI."""

import os
import subprocess
import sys
from datetime import date
from pathlib import Path

import pytest

from quarterwatt import cli
from quarterwatt.plans import batch_run
from quarterwatt.plans.handover import ASSET_INFEED
from quarterwatt.plans.infeed.jobs import best_of_infeed_job
from quarterwatt.plans.infeed.queries import infeed_preview
from quarterwatt.plans.reporting.jobs import performance_report_job
from quarterwatt.plans.reporting.queries import performance_report_text
from quarterwatt.plans.settlement.flat_invoices import simple_invoice_job
from quarterwatt.plans.sql_definitions import load_definition
from quarterwatt.storage.outputs import MissingOutputError
from tests.builders import (
    NOON,
    add_file,
    at,
    make_forecast_payload,
    make_live_payload,
    messages,
    make_technical_record,
    make_trade,
)
from tests.comparison import assert_matches_sql, assert_rows, run_sql

JOBS = [
    "forecast_job",
    "best_of_infeed_job",
    "trading_metrics_job",
    "simple_invoice_job",
    "performance_report_job",
]


@pytest.fixture
def plant(tmp_path) -> str:
    """Write only the three required tables for a single plant and return the input directory."""
    input_dir = tmp_path / "in"
    readings = [(at(minute), 0) for minute in range(3)] + [
        (at(15 + n), 6000) for n in range(3)
    ]
    add_file(
        input_dir, "live_messages", messages([make_live_payload("WND-1", readings)])
    )
    forecast_payloads = [
        make_forecast_payload(asset_id, NOON, [(at(15), 4000)])
        for asset_id in ("WND-1", "WND-stray")
    ]
    add_file(input_dir, "forecast_messages", messages(forecast_payloads))
    add_file(input_dir, "technical_assets", [make_technical_record("WND-1")])
    return str(input_dir)


def read_report_lines(report_dir: Path) -> list[str]:
    return "".join(
        part.read_text("utf-8") for part in sorted(report_dir.glob("part-*"))
    ).splitlines()


def test_batch_run_overwrites_outputs_and_matches_standalone_jobs(
    spark, tmp_path, sample_dir, odd_dir
):
    batch_run.run_all_jobs(spark, sample_dir, str(tmp_path))
    outcomes = batch_run.run_all_jobs(spark, odd_dir, str(tmp_path))

    expected_counts = [len(run_sql(load_definition(job), odd_dir)) for job in JOBS]
    assert_rows(
        outcomes,
        [(n + 1, job, "completed", expected_counts[n]) for n, job in enumerate(JOBS)],
    )
    infeed_df = ASSET_INFEED.read(spark, str(tmp_path))
    assert_matches_sql(infeed_df, load_definition("best_of_infeed_job"), odd_dir)
    for subdir, definition, columns in (
        ("infeed/metrics", "infeed_metrics", "forecast_accuracy, total_assets"),
        (
            "trading/portfolio_metrics",
            "portfolio_trading_metrics",
            "total_trades, portfolio_vwap",
        ),
        ("flat_invoices/invoices_json", "simple_invoice_job", "asset_id, total_gross"),
        (
            "performance/portfolio_metrics",
            "portfolio_performance",
            "total_assets, net_revenue_eur",
        ),
    ):
        output_df = spark.read.json(str(tmp_path / subdir)).select(*columns.split(", "))
        sql = f"SELECT {columns} FROM ({load_definition(definition)})"
        assert_matches_sql(output_df, sql, odd_dir)
    expected_lines = [
        row.line for row in performance_report_text(spark, odd_dir).collect()
    ]
    assert read_report_lines(tmp_path / "performance/report") == expected_lines


def test_batch_run_continues_after_job_failure(spark, tmp_path, plant):
    arguments = [
        "--input-dir",
        plant,
        "--output-dir",
        str(tmp_path),
        "--run-date",
        "2025-06-01",
    ]
    assert cli.main(["run_all_jobs", *arguments]) == 1

    outcomes = spark.read.json(f"{tmp_path}/outcomes").orderBy("run_order").collect()
    assert [row.output_rows for row in outcomes] == [1, 2, None, 1, 1]
    assert outcomes[2].status == "failed" and "private_trades" in outcomes[2].error
    unknown_assets = spark.read.csv(f"{tmp_path}/forecast/unknown_assets", header=True)
    assert_rows(unknown_assets, [("WND-stray", "forecast_messages")])
    invoices = spark.read.json(f"{tmp_path}/flat_invoices/invoices_json")
    assert_rows(invoices.select("invoice_date", "total_net"), [("2025-06-01", 258.0)])
    lines = read_report_lines(tmp_path / "performance/report")
    expected_lines = [
        "PORTFOLIO PERFORMANCE REPORT",
        "Report date: 2025-06-01",
        "Production: 1.50 MWh",
        "Market price: €50.00/MWh",
        "Wind Farm WND-1 (WND-1)",
        "  Forecast accuracy: 50.0%",
        "  Net revenue: €50.00",
    ]
    assert [line for line in lines if line in expected_lines] == expected_lines


def test_upstream_failure_propagates_to_dependent_jobs(spark, tmp_path):
    add_file(tmp_path, "private_trades", [make_trade(1)])
    outcomes = (
        batch_run.run_all_jobs(spark, str(tmp_path)).orderBy("run_order").collect()
    )
    assert [row.status for row in outcomes] == [
        "failed",
        "failed",
        "completed",
        "failed",
        "failed",
    ]


def test_infeed_uses_measurements_when_forecast_output_is_missing(
    spark, tmp_path, plant
):
    infeed_df = best_of_infeed_job(spark, plant, str(tmp_path))
    expected = [(0.0, 0.0, "measured"), (0.0, 6000.0, "measured")]
    assert_rows(
        infeed_df.select("forecast_kw", "best_of_infeed_kw", "data_source"), expected
    )


@pytest.mark.parametrize("job", [simple_invoice_job, performance_report_job])
def test_missing_infeed_output_raises_clear_error(spark, tmp_path, plant, job):
    with pytest.raises(MissingOutputError, match="run the infeed job"):
        job(spark, plant, str(tmp_path))


def test_flat_invoices_can_bill_physical_energy(spark, plant):
    invoices = simple_invoice_job(spark, plant, hours_per_row=0.25)
    assert_rows(
        invoices,
        [("WND-1", date(2025, 5, 2), 1.5, 67.5, 3.0, 0.0, 64.5, 12.26, 76.76, 0)],
    )


def test_invalid_stored_kw_values_default_to_zero(spark, tmp_path, plant):
    # Simulate an output file corrupted by a manual edit.
    infeed_dir = tmp_path / "infeed/asset_infeed"
    infeed_dir.mkdir(parents=True)
    (infeed_dir / "part-0.csv").write_text(
        "header\na,WND,2025-03-29T12:00:00,n/a,,NaN,forecast\n"
    )
    (infeed_dir / "_SUCCESS").touch()
    preview = infeed_preview(spark, plant, str(tmp_path))
    assert_rows(preview, [(1, "a", "WND", NOON, 0.0, 0.0, 0.0, "forecast")])


def test_cli_passes_parameters_and_saves_result(spark, tmp_path, sample_dir):
    save_args = ["--save", str(tmp_path), "--format", "csv"]
    arguments = ["--input-dir", sample_dir, "--bins", "3", *save_args]
    (tmp_path / "unrelated.txt").touch()
    assert cli.main(["trade_price_histogram", *arguments]) == 0
    assert spark.read.csv(f"{tmp_path}/trade_price_histogram", header=True).count() == 3
    assert (tmp_path / "unrelated.txt").exists()


def test_application_cleans_up_only_its_own_intermediate_tables(tmp_path, plant):
    checkpoint_dir = tmp_path / "shared"
    other_run_dir = checkpoint_dir / "quarterwatt" / "of-another-run"
    other_run_dir.mkdir(parents=True)
    submit_args = (
        f"--master local[2] --conf spark.checkpoint.dir={checkpoint_dir} pyspark-shell"
    )
    command = ["measured_aligned_to_day", "--input-dir", plant, "--save", str(tmp_path)]
    # Reading the output to EOF also waits for the JVM, which exits after Python.
    subprocess.run(
        [sys.executable, "-m", "quarterwatt", *command],
        env=os.environ | {"PYSPARK_SUBMIT_ARGS": submit_args},
        cwd=Path(cli.__file__).parent.parent,
        capture_output=True,
        check=True,
        timeout=300,
    )
    assert list(other_run_dir.parent.iterdir()) == [other_run_dir]
    assert (tmp_path / "measured_aligned_to_day/_SUCCESS").exists()
