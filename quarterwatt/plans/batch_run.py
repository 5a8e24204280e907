"""Run the five batch jobs sequentially, passing data between them through persisted outputs."""

import logging
from collections.abc import Callable
from dataclasses import asdict, dataclass
from datetime import date
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from quarterwatt.plans.forecasting.jobs import forecast_job
from quarterwatt.plans.handover import RUN_DATE
from quarterwatt.plans.infeed.jobs import best_of_infeed_job
from quarterwatt.plans.reporting.jobs import performance_report_job
from quarterwatt.plans.settlement.flat_invoices import simple_invoice_job
from quarterwatt.plans.trading.jobs import trading_metrics_job
from quarterwatt.storage import paths
from quarterwatt.storage.outputs import write_json
from quarterwatt.storage.workspace import new_temp_path

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class _Step:
    job: str
    run: Callable[..., DataFrame]
    needs: str | None = None


@dataclass(frozen=True)
class _StepResult:
    status: str
    output_rows: int | None = None
    error: str | None = None


def run_all_jobs(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
    first_date: date | None = None,
    last_date: date | None = None,
) -> DataFrame:
    """Run forecasting, infeed, trading, flat-rate invoicing and reporting; return their statuses.

    A failure does not abort the run. A job whose upstream dependency failed is skipped and marked
    as failed, so it never reads stale output. After each job, the results so far, including errors,
    are written to ``<output_dir>/outcomes`` (JSON). Every job overwrites its outputs, so an
    interrupted run is safe to rerun. The jobs process delivery dates from ``first_date`` to
    ``last_date`` (default: all dates).
    """
    output_dir = output_dir or new_temp_path(spark, "run")
    invoice_job = partial(simple_invoice_job, invoice_date=run_date)
    report_job = partial(performance_report_job, run_date=run_date)
    steps = (
        _Step("forecast_job", forecast_job),
        _Step("best_of_infeed_job", best_of_infeed_job, needs="forecast_job"),
        _Step("trading_metrics_job", trading_metrics_job),
        _Step("simple_invoice_job", invoice_job, needs="best_of_infeed_job"),
        _Step("performance_report_job", report_job, needs="best_of_infeed_job"),
    )
    results: dict[str, _StepResult] = {}
    for step in steps:
        if step.needs and results[step.needs].status != "completed":
            results[step.job] = _StepResult(
                "failed", error=f"lacks the output of {step.needs}"
            )
        else:
            date_range = {"first_date": first_date, "last_date": last_date}
            results[step.job] = _run_step(
                step, spark, input_dir, output_dir, **date_range
            )
        results_df = write_json(
            _results_to_df(spark, results), paths.join(output_dir, "outcomes")
        )
    return results_df.drop("error")


def _run_step(step: _Step, *args, **kwargs) -> _StepResult:
    try:
        return _StepResult("completed", step.run(*args, **kwargs).count())
    except Exception as error:
        _log.exception("%s failed", step.job)
        return _StepResult("failed", error=f"{type(error).__name__}: {error}")


def _results_to_df(spark: SparkSession, results: dict[str, _StepResult]) -> DataFrame:
    rows = [
        {"run_order": run_order, "job": job, **asdict(result)}
        for run_order, (job, result) in enumerate(results.items(), start=1)
    ]
    schema = (
        "run_order int, job string, status string, output_rows bigint, error string"
    )
    return spark.createDataFrame(pa.Table.from_pylist(rows), schema).coalesce(1)
