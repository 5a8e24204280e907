"""Jobs on ingested tables never sort a whole input split and stay correct on edge-case data."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from quarterwatt.functions import frames
from quarterwatt.plans.daily_run import delivery_day_job
from quarterwatt.plans.datasets import Datasets
from quarterwatt.plans.ingested import SERIES, IngestedDatasets
from quarterwatt.plans.sql_definitions import load_definition
from quarterwatt.storage import outputs
from tests.builders import (
    NOON,
    at,
    make_forecast_payload,
    messages,
    make_meter_record,
    write_tables,
)
from tests.comparison import assert_matches_sql, assert_rows

INTERVAL_REPARTITION_PATTERN = (
    r"hashpartitioning\(asset_id#\d+, delivery_start#\d+, (\d+)\), REPARTITION_BY_NUM"
)
MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


@pytest.fixture(scope="module")
def ingest_dir(spark, odd_dir, tmp_path_factory) -> str:
    output_dir = str(tmp_path_factory.mktemp("ingested"))
    IngestedDatasets(spark, odd_dir, output_dir).ingest(SERIES)
    return output_dir


@pytest.fixture
def session(spark, monkeypatch):
    """Return a session in which even small tables are split across several tasks."""
    monkeypatch.setattr(frames, "FILE_BYTES_PER_TASK", 8 * 1024)
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.shuffle.partitions", "1")
    return new_session


def get_steps_before_shuffle(plan_text: str, column: str) -> list[str]:
    """Return the plan fragment between each scan of ``column`` and its first shuffle."""
    scans = re.finditer(rf"FileScan parquet \[[^\]]*\b{column}#", plan_text)
    return [plan_text[: scan.start()].rpartition(" Exchange ")[2] for scan in scans]


def test_daily_run_repartitions_forecast_points_before_sorting(
    session, monkeypatch, odd_dir, ingest_dir
):
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan_and_init(writer, df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_plan_and_init)
    summary_df = delivery_day_job(session, odd_dir, ingest_dir, skip_ingest=True)

    pre_shuffle_steps = get_steps_before_shuffle("".join(plans), "version")
    assert pre_shuffle_steps
    assert all(
        re.match(INTERVAL_REPARTITION_PATTERN, steps) and "Sort" not in steps
        for steps in pre_shuffle_steps
    )
    assert_matches_sql(summary_df, load_definition("delivery_day_job"), odd_dir)


def test_estimate_sources_are_copartitioned_and_partition_count_scales_with_input(
    session, monkeypatch, capsys, odd_dir, ingest_dir
):
    def get_partition_count(bytes_per_task: int) -> int:
        monkeypatch.setattr(frames, "FILE_BYTES_PER_TASK", bytes_per_task)
        IngestedDatasets(session, odd_dir, ingest_dir).estimates.explain()
        plan = capsys.readouterr().out
        assert "Exchange" not in plan.partition("Union")[0]
        forecast_count, measured_count, metered_count = map(
            int, re.findall(INTERVAL_REPARTITION_PATTERN, plan)
        )
        assert forecast_count == measured_count == metered_count
        return forecast_count

    assert get_partition_count(bytes_per_task=100) > 5 * get_partition_count(
        bytes_per_task=1000
    )


def test_repartitioned_estimates_match_estimates_from_malformed_raw_feeds(
    session, odd_dir, ingest_dir
):
    ingested = IngestedDatasets(session, odd_dir, ingest_dir)
    assert_rows(ingested.estimates, Datasets(session, odd_dir).estimates)


@pytest.mark.parametrize("days", [0, 3, 40])
def test_ingest_writes_all_forecast_points_without_sort_in_plan(
    session, tmp_path, days
):
    points = [
        (at(day * 24 * 60 + minutes), 1.0) for minutes in (0, 15) for day in range(days)
    ]
    payload = make_forecast_payload("WND-1", NOON, points)
    input_dir = write_tables(
        tmp_path / "in", forecast_messages=messages([payload, None, payload])
    )
    datasets = IngestedDatasets(session, input_dir, str(tmp_path))
    datasets.ingest(["forecast_points"])

    session.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = session._jsparkSession.sharedState().statusStore().executionsList()
    plans = (
        executions.apply(i).physicalPlanDescription() for i in range(executions.size())
    )
    (write_plan,) = (
        plan for plan in plans if plan and f"{datasets.folder}/forecast_points" in plan
    )
    assert "Sort" not in write_plan
    assert_rows(
        datasets.forecast_points.select("delivery_start", "value_kw"), points * 2
    )


def test_meter_records_are_repartitioned_before_aggregation(session, tmp_path, capsys):
    original = make_meter_record("MP-1", "20250330", NOON, 1.0)
    corrected = make_meter_record("MP-1", "20250410", NOON, 2.0)
    null_record = make_meter_record("MP-1", "20250420", NOON, None)
    input_dir = write_tables(
        tmp_path, final_production=[original, original, corrected, null_record]
    )
    result_df = SERIES["final_production_upsert"].decode(
        Datasets(session, input_dir).meter_records
    )

    result_df.explain()
    (pre_shuffle_steps,) = get_steps_before_shuffle(capsys.readouterr().out, "kw")
    assert "Aggregate" not in pre_shuffle_steps
    assert_rows(result_df.drop("issued_on"), [("MP-1", NOON, 2.0, 2)])


@pytest.mark.parametrize("own_limit", [None, "0", "5"])
def test_unsorted_writes_restores_session_config(session, own_limit):
    if own_limit is not None:
        session.conf.set(MAX_FILE_WRITERS_KEY, own_limit)
    with pytest.raises(InterruptedError), outputs.unsorted_writes(session):
        assert own_limit in (None, session.conf.get(MAX_FILE_WRITERS_KEY))
        raise InterruptedError
    assert session.conf.get(MAX_FILE_WRITERS_KEY, None) == own_limit
