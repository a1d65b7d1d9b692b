"""Run sales, service, inventory and ERP jobs on Spark."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import is_dataclass
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from forecourt.jobs import JOBS, succeeded
from forecourt.plans.sql import sql_query
from forecourt.session import build_session
from forecourt.sources.exports import export_report
from forecourt.sources.folders import Folder
from forecourt.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. The exit code is 1 if a job's checks fail and 2 for usage errors."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        _list_jobs()
        return 0
    try:
        _validate_locations(args)
        job_kwargs = (
            _build_job_kwargs(JOBS[args.job], args.set) if "job" in args else {}
        )
    except ValueError as error:
        parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("forecourt").setLevel(logging.INFO)
    spark = build_session(args.master)
    warehouse = Warehouse(spark, args.namespace, args.root) if args.namespace else None
    if args.command == "expired":
        for folder in warehouse.expired_folders():
            print(folder.path)
        return 0
    if args.command == "sql":
        _output_result(
            spark, sql_query(spark, args.source or warehouse, args.text), args
        )
        return 0

    job = JOBS[args.job]
    if "target" in inspect.signature(job).parameters:
        job_kwargs["target"] = warehouse
    result = job(
        spark, args.source or (warehouse if _needs_source(job) else None), **job_kwargs
    )
    _output_result(spark, result, args)
    return 0 if succeeded(job, result) else 1


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--namespace", help="the warehouse to use; without it, a job is a trial run"
    )
    common_parser.add_argument("--root", help="the folder for the warehouse's files")
    common_parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not set it"
    )
    query_parser = argparse.ArgumentParser(add_help=False, parents=[common_parser])
    query_parser.add_argument(
        "--source", help="a folder of input tables; by default, the warehouse"
    )
    query_parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )
    query_parser.add_argument(
        "--export", metavar="FOLDER", help="write the result as CSV and Parquet"
    )

    parser = argparse.ArgumentParser(prog="forecourt", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs and their parameters")
    run_parser = subparsers.add_parser("run", parents=[query_parser], help="run a job")
    run_parser.add_argument("job", choices=JOBS, metavar="JOB")
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="set a job parameter",
    )
    sql_parser = subparsers.add_parser(
        "sql", parents=[query_parser], help="run a query over the named tables"
    )
    sql_parser.add_argument("text")
    subparsers.add_parser(
        "expired",
        parents=[common_parser],
        help="list superseded folders of stored tables",
    )
    return parser


def _validate_locations(args: argparse.Namespace) -> None:
    if args.namespace:
        return
    if args.root or args.command == "expired":
        raise ValueError("--namespace is missing")
    if not args.source and (args.command == "sql" or _needs_source(JOBS[args.job])):
        raise ValueError("name the input with --source or --namespace")


def _needs_source(job: Callable) -> bool:
    return (
        inspect.signature(job).parameters["source"].default is inspect.Parameter.empty
    )


def _get_configurable_params(job: Callable) -> dict[str, inspect.Parameter]:
    parameters = inspect.signature(job).parameters
    injected_names = ("spark", "source", "target")
    return {name: parameters[name] for name in parameters if name not in injected_names}


def _build_job_kwargs(job: Callable, assignments: Sequence[str]) -> dict:
    """Build the job's keyword arguments. ``loaded_at`` and ``as_of`` default to now, in UTC."""
    parameters = _get_configurable_params(job)
    now = datetime.now(UTC)
    time_defaults = {"loaded_at": now, "as_of": now.date()}
    job_kwargs = {
        name: value for name, value in time_defaults.items() if name in parameters
    }
    for assignment in assignments:
        name, _, raw_value = assignment.partition("=")
        if name not in parameters:
            raise ValueError(f"{job.__name__} has no parameter {name}")
        try:
            job_kwargs[name] = _parse_value(raw_value, parameters[name].annotation)
        except (TypeError, ValueError) as error:
            raise ValueError(
                f"{raw_value!r} is no value for {name}: {error}"
            ) from error
    return job_kwargs


def _parse_value(raw_value: str, param_type: object) -> object:
    """Return strings unchanged, parse dates and datetimes as ISO 8601, and other types as JSON."""
    if param_type in (str, str | None):
        return raw_value
    if param_type in (date, datetime):
        return param_type.fromisoformat(raw_value)
    value = json.loads(raw_value)
    return param_type(**value) if is_dataclass(param_type) else value


def _list_jobs() -> None:
    for name, job in JOBS.items():
        summary = inspect.getdoc(job).partition("\n")[0]
        print(f"{name}({', '.join(_get_configurable_params(job))})\n    {summary}")


def _output_result(
    spark: SparkSession, result: DataFrame, args: argparse.Namespace
) -> None:
    if args.export:
        export_report(result, Folder(spark, args.export))
        log.info("Exported to %s", args.export)
    if args.show:
        result.show(args.show, truncate=40)
