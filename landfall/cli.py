"""Command-line interface: one subcommand per job, with the job's parameters exposed as options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date
from functools import partial
from types import UnionType
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from landfall.catalog import batch_jobs, stream_jobs
from landfall.plans.warehouse import STANDARD_CHECKS, Warehouse
from landfall.quality.checks import reconciliation
from landfall.session import create_session
from landfall.sources import RawFiles, RawLayout, Source
from landfall.sources.monthly_files import ALL_MONTHS
from landfall.streaming.job import StreamJob, read_landing_folder


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("landfall").setLevel(logging.INFO)
    return options.run(create_session(f"landfall {options.command}"), options) or 0


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="landfall", description="Jobs on border arrival records."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str, doc_source: Callable, handler: Callable
    ) -> argparse.ArgumentParser:
        description = inspect.getdoc(doc_source)
        command = subparsers.add_parser(
            name, help=description.partition("\n\n")[0], description=description
        )
        command.set_defaults(run=handler)
        return command

    for name, job in batch_jobs().items():
        command = add_command(name, job, partial(_run_batch_job, job))
        for parameter in _parameters(job):
            if parameter.name == "data":
                _add_source_options(command)
            else:
                _add_parameter(command, parameter)
        _add_result_options(command)

    for name, job in stream_jobs().items():
        command = add_command(name, job, partial(_run_stream_job, job))
        _add_source_options(command)
        command.add_argument(
            "landing_dir",
            help="folder in which Parquet files appear under file_month=<month>",
        )
        command.add_argument(
            "output_dir", help="folder for the job's tables and checkpoints"
        )
        command.add_argument(
            "--every",
            help="keep running, with a batch every so often, such as '5 minutes'",
        )
        _add_result_options(command)

    command = add_command("check", _run_checks, _run_checks)
    command.add_argument("warehouse_dir")
    command.add_argument(
        "--reconcile",
        action="store_true",
        help="also fail if the fact lacks any arrival at all",
    )
    command = add_command("sql", _run_query, _run_query)
    command.add_argument("warehouse_dir")
    command.add_argument("statement")
    _add_result_options(command)
    return parser


def _parameters(job: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[1:]


def _option_name(name: str) -> str:
    return "--" + name.replace("_", "-")


def _argparse_kwargs(annotation) -> dict:
    """Return the ``add_argument`` keyword arguments for parsing a value of the annotated type."""
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    if isinstance(annotation, UnionType):
        return _argparse_kwargs(get_args(annotation)[0])
    if get_args(annotation):
        return {"nargs": "+", **_argparse_kwargs(get_args(annotation)[0])}
    return {"type": date.fromisoformat if annotation is date else annotation}


def _add_parameter(
    command: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    kwargs = _argparse_kwargs(parameter.annotation)
    if parameter.default is parameter.empty:
        command.add_argument(parameter.name, **kwargs)
    else:
        command.add_argument(
            _option_name(parameter.name),
            default=parameter.default,
            help="default: %(default)s",
            **kwargs,
        )


def _add_source_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "data", help="a delivery folder, or a folder of Parquet tables"
    )
    group = command.add_argument_group("layout of a delivery folder")
    group.add_argument(
        "--months",
        type=int,
        nargs="+",
        help="the monthly files to read; default: all twelve",
    )
    for field in fields(RawLayout):
        group.add_argument(
            _option_name(field.name),
            help=f"default: {field.default}",
            **_argparse_kwargs(field.type),
        )


def _add_result_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--save",
        metavar="PATH",
        help="write the whole result to this new folder as Parquet",
    )
    command.add_argument(
        "--show",
        metavar="ROWS",
        type=int,
        default=20,
        help="rows to print; default: 20",
    )


def _resolve_source(spark: SparkSession, options: argparse.Namespace) -> str | Source:
    layout = {field.name: getattr(options, field.name) for field in fields(RawLayout)}
    layout = {name: value for name, value in layout.items() if value is not None}
    if layout or options.months:
        return RawFiles(
            spark, options.data, options.months or ALL_MONTHS, RawLayout(**layout)
        )
    return options.data


def _output_result(result: DataFrame, options: argparse.Namespace) -> None:
    if options.save:
        result.write.parquet(options.save)
        result = result.sparkSession.read.schema(result.schema).parquet(options.save)
    if options.show:
        result.show(options.show, truncate=40)


def _run_batch_job(
    job: Callable[..., DataFrame], spark: SparkSession, options: argparse.Namespace
) -> None:
    job_kwargs = {
        parameter.name: getattr(options, parameter.name)
        for parameter in _parameters(job)
    }
    if "data" in job_kwargs:
        job_kwargs["data"] = _resolve_source(spark, options)
    _output_result(job(spark, **job_kwargs), options)


def _run_stream_job(
    job_class: type[StreamJob], spark: SparkSession, options: argparse.Namespace
) -> None:
    job = job_class(spark, _resolve_source(spark, options), options.output_dir)
    arrivals = read_landing_folder(spark, options.landing_dir)
    if options.every:
        job.start(arrivals, processingTime=options.every)
        spark.streams.awaitAnyTermination()
    else:
        job.catch_up(arrivals)
    _output_result(job.result(), options)


def _run_checks(spark: SparkSession, options: argparse.Namespace) -> int:
    """Check a stored star schema. The exit status is 1 if any check fails."""
    checks = (
        (*STANDARD_CHECKS, reconciliation) if options.reconcile else STANDARD_CHECKS
    )
    return int(
        not all(
            result.passed
            for result in Warehouse(spark, options.warehouse_dir).check(*checks)
        )
    )


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run Spark SQL on a stored star schema, whose views are arrivals, demographics, airports and fact."""
    Warehouse(spark, options.warehouse_dir).create_views()
    _output_result(spark.sql(options.statement), options)
