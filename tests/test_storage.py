"""Tests for output round trips, fault-tolerant merges and intermediate tables."""

from datetime import date, datetime
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from quarterwatt.functions.numbers import sum_columns
from quarterwatt.plans.loading import split_into_loads
from quarterwatt.storage import merging, outputs, paths, workspace
from tests.builders import make_df
from tests.comparison import assert_rows, get_file_mtimes, collect_sorted_rows

COUNT_SCHEMA = "name string, amount bigint, delivery_start timestamp_ntz"
MONDAY = datetime(2025, 3, 31, 12)
TUESDAY = datetime(2025, 4, 1, 12)


def add_up(rows):
    return rows.groupBy("name", "delivery_start").agg(*sum_columns("amount"))


@pytest.fixture
def table(spark, tmp_path):
    counts = merging.MergedTable(
        spark, str(tmp_path), COUNT_SCHEMA, merging.BY_DELIVERY_DATE, add_up
    )
    counts.merge(
        make_df(spark, COUNT_SCHEMA, [("a", 1, MONDAY), ("a", 10, TUESDAY)]), 0
    )
    return counts


@pytest.mark.parametrize("write", [outputs.write_csv, outputs.write_json])
def test_round_trip_preserves_edge_case_values(spark, tmp_path, write):
    names = [
        " a ",
        '"',
        'a,"b"',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "#a",
        "\\",
        '\\"',
        "null",
        "name",
        " ",
    ]
    names += ["ü😀", "x" * 100_000]
    rows = [(name, datetime(2025, 3, 9, 2, 30, 0, 1), 0.1 + 0.2) for name in names]
    original = make_df(spark, "name string, moment timestamp_ntz, kw double", rows)
    assert collect_sorted_rows(write(original, str(tmp_path))) == collect_sorted_rows(
        original
    )


def test_merge_rewrites_only_affected_partitions(spark, tmp_path, table):
    monday_partition = tmp_path / f"current/delivery_date={MONDAY.date()}"
    mtimes_before = get_file_mtimes(monday_partition)
    table.merge(make_df(spark, COUNT_SCHEMA, [("a", 5, TUESDAY)]), 1)
    assert_rows(table.read(), [("a", 1, MONDAY), ("a", 15, TUESDAY)])
    assert mtimes_before and get_file_mtimes(monday_partition) == mtimes_before


def test_replaying_load_is_idempotent(spark, table):
    for _ in range(2):
        table.merge(make_df(spark, COUNT_SCHEMA, [("a", 5, TUESDAY)]), 1)
    assert_rows(table.read(), [("a", 1, MONDAY), ("a", 15, TUESDAY)])


def test_replaying_initial_load_is_idempotent(spark, table):
    table.merge(make_df(spark, COUNT_SCHEMA, [("a", 1, MONDAY), ("a", 10, TUESDAY)]), 0)
    assert_rows(table.read(), [("a", 1, MONDAY), ("a", 10, TUESDAY)])


def interrupt_merge_after_monday(table, load_df, monkeypatch, load_id=None):
    replace_partitions = outputs.replace_partitions

    def write_monday_then_fail(rows, folder, column, **options):
        replace_partitions(
            rows.filter(rows[column] == MONDAY.date()), folder, column, **options
        )
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(outputs, "replace_partitions", write_monday_then_fail)
        table.merge(load_df, load_id)


def test_merge_interrupted_between_partitions_can_be_retried(spark, table, monkeypatch):
    load_df = make_df(spark, COUNT_SCHEMA, [("a", 2, MONDAY), ("a", 20, TUESDAY)])
    interrupt_merge_after_monday(table, load_df, monkeypatch, 1)
    assert_rows(table.read(), [("a", 3, MONDAY), ("a", 10, TUESDAY)])
    table.merge(load_df, 1)
    assert_rows(table.read(), [("a", 3, MONDAY), ("a", 30, TUESDAY)])


def test_merge_recovers_missing_partition_after_crash(spark, tmp_path, monkeypatch):
    table = merging.MergedTable(
        spark, str(tmp_path), COUNT_SCHEMA, merging.BY_DELIVERY_DATE, add_up
    )
    interrupt_merge_after_monday(
        table, make_df(spark, COUNT_SCHEMA, [("a", 10, TUESDAY)]), monkeypatch
    )
    table.merge(make_df(spark, COUNT_SCHEMA, [("b", 1, TUESDAY)]))
    assert_rows(table.read(), [("a", 10, TUESDAY), ("b", 1, TUESDAY)])


def test_failure_before_commit_marker_leaves_table_unchanged(spark, table, monkeypatch):
    load_df = make_df(spark, COUNT_SCHEMA, [("a", 2, MONDAY)])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(paths, "write_marker", lambda *_: 1 / 0)
        table.merge(load_df, 1)
    assert table.last_load("stream") == 0
    table.merge(load_df, 1)
    assert_rows(table.read(), [("a", 3, MONDAY), ("a", 10, TUESDAY)])


def test_merge_into_new_partition_skips_others_and_leaves_no_stale_files(
    spark, tmp_path, table
):
    for file in get_file_mtimes(tmp_path):
        # Corrupt the existing files so that any attempt to read them fails.
        file.write_bytes(b"no Parquet")
    for load_id in (1, 2, 3):
        table.merge(
            make_df(spark, COUNT_SCHEMA, [("a", 1, datetime(2025, 4, 2, 12))]), load_id
        )
    assert (
        len(get_file_mtimes(tmp_path / "current")) == 3
        and len(get_file_mtimes(tmp_path)) == 4
    )


def test_merge_does_not_read_back_staged_files(spark, tmp_path, monkeypatch):
    write_marker = paths.write_marker

    def corrupt_files_and_write_marker(*args):
        for file in get_file_mtimes(tmp_path / "pending"):
            # Corrupt the staged files so that any attempt to read them back fails.
            file.write_bytes(b"no Parquet")
        write_marker(*args)

    monkeypatch.setattr(paths, "write_marker", corrupt_files_and_write_marker)
    table = merging.MergedTable(
        spark, str(tmp_path), COUNT_SCHEMA, merging.BY_DELIVERY_DATE, add_up
    )
    for load_id in range(2):
        table.merge(
            make_df(spark, COUNT_SCHEMA, [("a", 1, MONDAY), ("a", 10, TUESDAY)]),
            load_id,
        )
    assert_rows(table.read(), [("a", 2, MONDAY), ("a", 20, TUESDAY)])


def test_merge_handles_empty_loads_null_keys_and_duplicates_without_cache_leaks(
    spark, tmp_path
):
    persisted_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    table = merging.MergedTable(
        spark, str(tmp_path), COUNT_SCHEMA, merging.BY_DELIVERY_DATE, add_up
    )
    edge_case_rows = [(None, 1, MONDAY), (None, 1, MONDAY), ("", None, TUESDAY)]
    for load_id, rows in enumerate([[], edge_case_rows, [], edge_case_rows]):
        table.merge(make_df(spark, COUNT_SCHEMA, rows), load_id)
        assert table.last_load("stream") == load_id
    assert_rows(table.read(), [(None, 4, MONDAY), ("", None, TUESDAY)])
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= persisted_before


def test_large_partition_is_written_by_multiple_tasks(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    table = merging.PartitionedTable(
        session, str(tmp_path), COUNT_SCHEMA, merging.BY_DELIVERY_DATE
    )
    key_df = make_df(session, COUNT_SCHEMA, [("a", 0, MONDAY)]).drop("amount")
    table.replace(
        session.range(0, 50_000, 1, 4).toDF("amount").crossJoin(F.broadcast(key_df))
    )
    assert (
        table.read().count() == 50_000
        and len(get_file_mtimes(tmp_path / "current")) > 1
    )


@pytest.mark.parametrize(
    ("loads", "sizes"), [(1, [6]), (2, [4, 2]), (9, [2, 1, 1, 1, 1])]
)
def test_loads_are_split_by_issue_date_range_and_cover_all_records(spark, loads, sizes):
    issue_dates = [(date(2025, 3, day),) for day in (30, 1, 2, 9, 1, 4)]
    records = make_df(spark, "issued_on date", issue_dates)
    assert [
        load.count() for load in split_into_loads(records, records.issued_on, loads)
    ] == sizes


@pytest.mark.parametrize(
    ("limit", "join"), [(10**6, "BroadcastHashJoin"), (10, "SortMergeJoin")]
)
def test_broadcasts_only_tables_within_size_limit(spark, capsys, limit, join):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    lookup = workspace.broadcast_if_small(session.range(100), "lookup", limit)
    session.range(1000).join(lookup, "id").explain()
    assert join in capsys.readouterr().out


def test_temp_path_uses_session_checkpoint_dir(spark):
    temp_path = workspace.new_temp_path(spark, "step")
    configured_dir = spark.conf.get(workspace.CHECKPOINT_SETTING, None)
    assert temp_path.startswith(configured_dir or spark.sparkContext.getCheckpointDir())


def test_temp_path_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.new_temp_path(SimpleNamespace(sparkContext=context, conf={}), "step")


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        workspace.run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]


def test_job_cleans_up_only_its_own_intermediate_tables(spark):
    def exists_on_disk(rows) -> bool:
        return paths.exists(spark, rows.inputFiles()[0])

    @workspace.releases_intermediates
    def job(spark):
        (inner_df,) = workspace.run_concurrently(
            spark, lambda: workspace.materialize(outer_df, "inner")
        )
        return inner_df

    outer_df = workspace.materialize(spark.range(3), "earlier")
    assert not exists_on_disk(job(spark)) and exists_on_disk(outer_df)


def test_materialize_and_clean_up_keeps_only_final_result(spark):
    intermediates = []

    def build_doubled_ids():
        intermediates.append(workspace.materialize(spark.range(2), "first"))
        return intermediates[0].selectExpr("2 * id AS id")

    assert_rows(
        workspace.materialize_and_clean_up(spark, build_doubled_ids, "last"),
        [(0,), (2,)],
    )
    assert not paths.exists(spark, intermediates[0].inputFiles()[0])
