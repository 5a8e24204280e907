"""Intermediate tables in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import wraps

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterwatt.storage import paths
from quarterwatt.storage.outputs import write_parquet

CHECKPOINT_SETTING = "spark.checkpoint.dir"
BROADCAST_LIMIT_BYTES = 16 * 1024 * 1024

_job_temp_paths: ContextVar[list[str]] = ContextVar("made_by_job")


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique temporary path accessible to all executors."""
    return paths.join(
        _get_shared_root(spark), "quarterwatt", f"{purpose}-{uuid.uuid4().hex}"
    )


def job_folder(spark: SparkSession, output_dir: str | None, job: str) -> str:
    """Return ``<output_dir>/<job>``, or a new temporary path if ``output_dir`` is None."""
    return (
        new_temp_path(spark, job) if output_dir is None else paths.join(output_dir, job)
    )


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write rows to an intermediate table and return a DataFrame that reads from it.

    Unlike a cache, the table survives executor loss, truncates the lineage, allows column pruning
    per consumer, and gives the planner accurate size statistics. It is deleted when the application
    exits, or at the end of a job decorated with ``releases_intermediates``.
    """
    materialized_df, _ = _write_intermediate(rows, purpose)
    return materialized_df


def materialize_and_clean_up(
    spark: SparkSession, build_df: Callable[[], DataFrame], purpose: str
) -> DataFrame:
    """Materialize the result of ``build_df`` and delete the intermediate tables it created."""
    with _intermediate_scope(spark) as temp_paths:
        materialized_df, path = _write_intermediate(build_df(), purpose)
        temp_paths.remove(path)
    _job_temp_paths.get([]).append(path)
    return materialized_df


def broadcast_if_small(
    rows: DataFrame, purpose: str, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Materialize a lookup table and add a broadcast hint if its size on disk is within the limit.

    A price series is small regardless of how many trades it aggregates, but the planner only learns
    this after it has started shuffling the other side of the join. Above the limit, the table is
    returned without a hint and uses a regular shuffle join.
    """
    materialized_df, path = _write_intermediate(rows, purpose)
    is_small = paths.size_in_bytes(rows.sparkSession, path) <= limit_bytes
    return F.broadcast(materialized_df) if is_small else materialized_df


def releases_intermediates[**P](job: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate a job to delete its intermediate tables when it ends.

    The DataFrame it returns must read only from the job's outputs.
    """

    @wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        with _intermediate_scope(spark):
            return job(spark, *args, **kwargs)

    return wrapper


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order.

    This keeps the cluster busy while one write waits on straggler tasks. All actions finish before
    the first error, if any, is raised.
    """
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        with_session = inheritable_thread_target(spark)
        futures = [
            pool.submit(copy_context().run, with_session(action)) for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def _intermediate_scope(spark: SparkSession) -> Iterator[list[str]]:
    """Track the intermediate tables written within the context and delete them on exit."""
    token = _job_temp_paths.set(temp_paths := [])
    try:
        yield temp_paths
    finally:
        _job_temp_paths.reset(token)
        for file_system, hadoop_path in (
            paths.resolve(spark, path) for path in temp_paths
        ):
            file_system.delete(hadoop_path, True)
            file_system.cancelDeleteOnExit(hadoop_path)


def _write_intermediate(rows: DataFrame, purpose: str) -> tuple[DataFrame, str]:
    """Write rows to a new temporary path. Only paths created here are ever cleaned up."""
    path = new_temp_path(rows.sparkSession, purpose)
    materialized_df = write_parquet(rows, path)
    file_system, hadoop_path = paths.resolve(rows.sparkSession, path)
    file_system.deleteOnExit(hadoop_path)
    _job_temp_paths.get([]).append(path)
    return materialized_df, path


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="quarterwatt-"))
    return sc.getCheckpointDir()
