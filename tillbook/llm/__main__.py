"""Apply a text operator to a folder of tables, and print or write its report."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from tillbook.jobs import discover_jobs, get_job_summary
from tillbook.llm import queries
from tillbook.reporting.display import preview
from tillbook.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="tillbook.llm", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit provides it"
    )
    commands = parser.add_subparsers(required=True, metavar="REPORT")
    for name, report in discover_jobs(queries).items():
        command = commands.add_parser(
            name, help=get_job_summary(report), description=report.__doc__
        )
        command.set_defaults(report=report)
        command.add_argument("data_dir")
        command.add_argument(
            "--output", help="a new folder for the whole report, as Parquet"
        )

    args = parser.parse_args(argv)
    result = args.report(build_session(args.master), args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        print(preview(result))


if __name__ == "__main__":
    main()
