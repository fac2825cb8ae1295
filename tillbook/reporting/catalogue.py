"""The catalogue of standard reports: list them, and run, preview or export them by number."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.concurrent import JobPool
from tillbook.operators.keyed import union_all
from tillbook.reporting import reports
from tillbook.reporting.display import preview
from tillbook.reporting.runner import (
    NumberedQuery,
    ShowCallback,
    select_queries,
    run_queries,
)
from tillbook.sources.csv_export import read_csv, write_csv
from tillbook.sources.releases import new_release
from tillbook.sources.tables import Tables, local_table

log = logging.getLogger(__name__)

REPORTS = {
    1: ("The first ten customers", reports.first_customers),
    2: ("Orders per city", reports.orders_by_city),
    3: ("Average price per category", reports.avg_price_by_category),
    4: ("Price range per brand", reports.price_range_by_brand),
    5: ("Gross sales per store", reports.sales_by_store),
    6: ("Units ordered per category", reports.units_by_category),
    7: ("Average discount per product", reports.avg_discount_by_product),
    8: ("Active and inactive staff per store", reports.staff_activity_by_store),
    9: ("Net spend per customer", reports.spend_by_customer),
    10: ("Stock per store and product", reports.stock_listing),
}

EXPORTS = {
    "customers_sample": reports.first_customers,
    "orders_by_city": reports.orders_by_city,
    "avg_price_by_category": reports.avg_price_by_category,
}


def run_reports(
    spark: SparkSession,
    data_dir: str,
    numbers: Sequence[int] | None = None,
    show: ShowCallback = log.info,
) -> DataFrame:
    """Run the reports with the given numbers (all by default) and return their outcomes.

    Each report is computed in full, and its first rows and row count are passed to ``show``. A
    failing report gets the status "failed" and an ``error``; the rest still run. An unknown number
    raises ``UnknownQueryNumberError`` before anything runs.
    """
    outcomes = run_queries(spark, _select_reports(spark, data_dir, numbers), show)
    return outcomes.withColumnRenamed("number", "report_no")


def run_all_reports(
    spark: SparkSession, data_dir: str, show: ShowCallback = log.info
) -> DataFrame:
    """Run all ten reports in order and return the status and row count of each."""
    return run_reports(spark, data_dir, show=show).drop("error")


def preview_reports(
    spark: SparkSession,
    data_dir: str,
    numbers: Sequence[int] = (5, 10),
    show: ShowCallback = log.info,
) -> DataFrame:
    """Return the first rows of the selected reports as truncated strings, one row per cell.

    This long format is meant for a front end to render. ``total_rows`` is the full report's row
    count, and the text passed to ``show`` indicates when rows were omitted.
    """
    cells = []
    for report in _select_reports(spark, data_dir, numbers):
        report_preview = preview(report.build())
        show(f"{report.number}. {report.description}\n{report_preview}\n")
        cells += [
            (report.number, row_no, column, cell, report_preview.total_rows)
            for row_no, row in enumerate(report_preview.rows, start=1)
            for column, cell in zip(report_preview.columns, row)
        ]
    ddl = (
        "report_no int, row_no int, column_name string, cell string, total_rows bigint"
    )
    return local_table(spark, cells, ddl)


def export_reports_csv(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export the first three reports as CSV and return the rows read back from the files.

    The release in ``target`` gets one ``<export_name>.csv`` output per report, in report order.
    """
    folder = Tables(spark, data_dir).folder
    with new_release(spark, target) as release, JobPool(spark) as pool:

        def export_report(name: str) -> DataFrame:
            report = EXPORTS[name](spark, folder)
            path = f"{release.path}/{name}.csv"
            write_csv(report, path)
            return read_csv(spark, path, report.schema).selectExpr(
                f"'{name}' AS export_name", "*"
            )

        return union_all(pool.map(export_report, EXPORTS))


def _select_reports(
    spark: SparkSession, data_dir: str, numbers: Sequence[int] | None
) -> list[NumberedQuery]:
    # Pin the release so all reports read the same data, even if a load finishes mid-run.
    folder = Tables(spark, data_dir).folder
    catalogue = [
        NumberedQuery(number, description, partial(report, spark, folder))
        for number, (description, report) in REPORTS.items()
    ]
    return select_queries(catalogue, numbers)
