"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
import logging
import typing
from collections.abc import Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import SparkSession

from blotter.catalog import JOBS, Job
from blotter.period import Period
from blotter.session import start_session

_ARG_PARSERS = {
    Period: Period.parse,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> None:
    options = vars(_build_parser(jobs).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("blotter").setLevel(logging.INFO)
    job = jobs[options.pop("job")]
    output_path = options.pop("save")
    num_rows = options.pop("show")
    spark = SparkSession.getActiveSession() or start_session()
    result_df = job(spark, options.pop("source_dir"), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(num_rows, truncate=False)


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="blotter", description="Run one job.")
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in sorted(jobs.items()):
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.add_argument("source_dir", help="folder of the landed source tables")
        _add_job_arguments(subparser, job)
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result as a new table"
        )
        subparser.add_argument(
            "--show", metavar="ROWS", type=int, default=20, help="rows to print"
        )
    return parser


def _add_job_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        arg_type, *_ = typing.get_args(parameter.annotation) or [parameter.annotation]
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            type=_ARG_PARSERS.get(arg_type, arg_type),
            nargs="*" if typing.get_origin(parameter.annotation) is tuple else None,
            default=parameter.default,
            help="default: %(default)s",
        )
