"""Command-line interface: run any plan by name, or process the feeds with a streaming job."""

import argparse
import inspect
import typing
from collections.abc import Collection, Sequence
from datetime import date, timedelta
from types import NoneType, UnionType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterwatt.plans.batch_run import run_all_jobs
from quarterwatt.plans.catalog import discover_plans
from quarterwatt.session import build_session
from quarterwatt.storage import paths
from quarterwatt.storage.outputs import write_csv, write_json, write_parquet
from quarterwatt.streaming.landing import FILES_PER_BATCH, STREAMS, open_stream

_WRITERS = {"parquet": write_parquet, "csv": write_csv, "json": write_json}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code, which is 1 if any job in a batch run failed."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    run = options.pop("run")
    save_dir = options.pop("save")
    file_format = options.pop("format")
    result = run(build_session(), **options)
    if save_dir:
        result = _WRITERS[file_format](result, paths.join(save_dir, command))
    result.show(truncate=False)
    has_failed = (
        run is run_all_jobs and not result.filter(F.col("status") == "failed").isEmpty()
    )
    return int(has_failed)


def minutes(text: str) -> timedelta:
    """Parse a duration given in minutes."""
    return timedelta(minutes=float(text))


def _build_parser() -> argparse.ArgumentParser:
    """Build a parser with a subcommand per plan and an option per parameter except the session."""
    parser = argparse.ArgumentParser(prog="quarterwatt", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, plan in (discover_plans() | {"stream": _run_stream}).items():
        description = inspect.getdoc(plan).replace("``", "")
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        _, *parameters = inspect.signature(plan).parameters.values()
        for parameter in parameters:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **_get_argument_options(parameter),
            )
        subparser.add_argument(
            "--save", metavar="FOLDER", help=f"store the result in FOLDER/{name}"
        )
        subparser.add_argument(
            "--format", choices=_WRITERS, default="parquet", help="for --save"
        )
        subparser.set_defaults(run=plan)
    return parser


def _get_argument_options(parameter: inspect.Parameter) -> dict:
    """Derive ``argparse`` options from a parameter's type annotation and default."""
    param_type = parameter.annotation
    if param_type is bool:
        return {"action": "store_true"}
    if isinstance(param_type, UnionType):
        (param_type,) = (
            member for member in typing.get_args(param_type) if member is not NoneType
        )
    is_list = typing.get_origin(param_type) in (Collection, Sequence)
    if is_list:
        (param_type,) = typing.get_args(param_type)
    return {
        "type": {date: date.fromisoformat, timedelta: minutes}.get(
            param_type, param_type
        ),
        "metavar": {date: "YYYY-MM-DD", timedelta: "MINUTES"}.get(param_type),
        "nargs": "+" if is_list else None,
        "choices": STREAMS if parameter.name == "stream" else None,
        "required": parameter.default is parameter.empty,
        "default": parameter.default,
        "help": (
            None
            if parameter.default in (parameter.empty, None)
            else "default: %(default)s"
        ),
    }


def _run_stream(
    spark: SparkSession,
    stream: str,
    input_dir: str,
    output_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
    every: timedelta | None = None,
    daily: bool = False,
) -> DataFrame:
    """Run a streaming job over the unprocessed files in the input table directories.

    With --every, keep polling at that interval until the process is stopped. With --daily,
    partition the job's tables by date instead of by hour.
    """
    job, sources = open_stream(
        spark, stream, input_dir, output_dir, files_per_batch, daily
    )
    if every is None:
        return job.catch_up(*sources)
    job.start(*sources, every=every).awaitTermination()
    return job.result()
