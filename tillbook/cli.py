"""Load, check and analyse a retail chain's data on Spark."""

from __future__ import annotations

import inspect
import logging
import sys
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from tillbook import jobs
from tillbook.reporting.catalogue import REPORTS, run_reports
from tillbook.reporting.display import preview
from tillbook.reporting.runner import UnknownQueryNumberError
from tillbook.reporting.script import read_script, run_sql_script
from tillbook.reporting.script_file import EmptyScriptError
from tillbook.session import build_session
from tillbook.sources import filesystem
from tillbook.sources.csv_export import write_csv
from tillbook.sources.delivery import CsvFolder
from tillbook.streaming.source import TriggerConfig

# Maps a job parameter's type annotation to its argparse keyword arguments.
_OPTION_TYPES = {
    "str": {},
    "Source": {},
    "bool": {"action": "store_true"},
    "int": {"type": int},
    "float": {"type": float},
    "date": {"type": date.fromisoformat},
    "Sequence[int]": {"type": int, "nargs": "+"},
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 1 if a query failed, 2 for a usage error."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    try:
        return arguments.command(arguments)
    except (
        UnknownQueryNumberError,
        EmptyScriptError,
        FileNotFoundError,
        FileExistsError,
    ) as error:
        print(error, file=sys.stderr)
        return 2


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tillbook", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit provides it"
    )
    subparsers = parser.add_subparsers(
        required=True, metavar="{jobs,reports,script,JOB}"
    )
    subparsers.add_parser("jobs", help="list the jobs").set_defaults(command=_list_jobs)

    reports_parser = subparsers.add_parser(
        "reports", help="list or run the standing reports"
    )
    reports_parser.set_defaults(command=_run_reports_command)
    script_parser = subparsers.add_parser(
        "script", help="list or run the statements of a SQL file"
    )
    script_parser.set_defaults(command=_run_script_command)
    script_parser.add_argument("file")
    for subparser in (reports_parser, script_parser):
        subparser.add_argument(
            "data_dir", nargs="?", help="the tables; without them, only list"
        )
        subparser.add_argument(
            "numbers", nargs="*", type=int, help="those to run (default: all)"
        )

    for name, job in jobs.all_jobs().items():
        subparser = subparsers.add_parser(
            name,
            description=inspect.getdoc(job),
            formatter_class=RawDescriptionHelpFormatter,
        )
        _add_job_options(subparser, job)
    return parser


def _add_job_options(parser: ArgumentParser, job: jobs.Job) -> None:
    parser.set_defaults(command=_run_job, job=job)
    _, input_param, *option_params = inspect.signature(job).parameters.values()
    parser.add_argument(input_param.name)
    for param in option_params:
        option_kwargs = _OPTION_TYPES.get(param.annotation.removesuffix(" | None"))
        if option_kwargs is not None:
            required = param.default is param.empty
            parser.add_argument(
                f"--{param.name.replace('_', '-')}",
                default=param.default,
                required=required,
                help=(
                    None
                    if required or param.default is None
                    else "default: %(default)s"
                ),
                **option_kwargs,
            )
    param_names = [param.name for param in (input_param, *option_params)]
    if "source" in param_names:
        parser.add_argument(
            "--multiline", action="store_true", help="allow quoted line breaks"
        )
    if "pace" in param_names:
        parser.add_argument("--files-per-batch", type=int)
        parser.add_argument(
            "--interval", help='keep running at this pace, e.g. "30 seconds"'
        )
    parser.add_argument(
        "--output", help="a new folder for the whole result; CSV if named *.csv"
    )


def _list_jobs(_: Namespace) -> int:
    for category, modules in jobs.JOB_CATEGORIES.items():
        print(category)
        for name, job in jobs.discover_jobs(*modules).items():
            print(f"  {name:<32}{jobs.get_job_summary(job)}")
    return 0


def _run_reports_command(arguments: Namespace) -> int:
    if not arguments.data_dir:
        for number, (description, _) in REPORTS.items():
            print(f"{number}. {description}")
        return 0
    spark = build_session(arguments.master)
    return _exit_status(
        run_reports(spark, arguments.data_dir, arguments.numbers or None, print)
    )


def _run_script_command(arguments: Namespace) -> int:
    if not arguments.data_dir:
        for block in read_script(arguments.file):
            print(f"{block.number}. {block.description}")
        return 0
    spark = build_session(arguments.master)
    numbers = arguments.numbers or None
    return _exit_status(
        run_sql_script(spark, arguments.data_dir, arguments.file, numbers, print)
    )


def _exit_status(results_df: DataFrame) -> int:
    return 0 if results_df.filter("status = 'failed'").isEmpty() else 1


def _run_job(arguments: Namespace) -> int:
    spark = build_session(arguments.master)
    if arguments.output and filesystem.exists(spark, arguments.output):
        raise FileExistsError(f"{arguments.output} exists already.")
    arg_values = {**vars(arguments), "spark": spark, "show": print}
    if "interval" in arg_values:
        arg_values["pace"] = TriggerConfig(
            arguments.files_per_batch, arguments.interval
        )
    if arg_values.get("multiline"):
        arg_values["source"] = CsvFolder(
            arguments.source or arguments.data_dir, multiline=True
        )
    job_params = inspect.signature(arguments.job).parameters
    result = arguments.job(**{name: arg_values[name] for name in job_params})

    if not arguments.output:
        print(preview(result))
    elif arguments.output.endswith(".csv"):
        write_csv(result, arguments.output)
    else:
        result.write.parquet(arguments.output)
    return (
        _exit_status(result)
        if "show" in job_params and "status" in result.columns
        else 0
    )
