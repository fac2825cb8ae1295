"""Export the stored tables as a loadable delivery of CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.loading.diagnostics import refresh_impact
from tillbook.operators.concurrent import JobPool
from tillbook.schema import LOAD_ORDER
from tillbook.sources.csv_export import write_csv
from tillbook.sources.delivery import CsvFolder
from tillbook.sources.releases import new_release
from tillbook.sources.tables import Tables


def export_tables_csv(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export the nine tables as CSV files for another warehouse, and verify the round trip.

    The release has one directory per table. A dry-run load in multiline mode is compared with the
    stored ``rows``. Each row is counted as ``unchanged``, ``altered`` (the loader reads empty
    strings and markers such as "None" as null) or ``lost`` (rejected on load).
    """
    tables = Tables(spark, data_dir)
    stored = {table.name: tables[table.name] for table in LOAD_ORDER}
    # The loader parses an empty flag as true, so null flags go into files that omit the column.
    outputs = stored | {
        "staffs": stored["staffs"].filter("active IS NOT NULL"),
        "unflagged/staffs": stored["staffs"].filter("active IS NULL").drop("active"),
    }
    with new_release(spark, target) as release, JobPool(spark) as pool:
        list(
            pool.map(
                write_csv,
                outputs.values(),
                [f"{release.path}/{name}" for name in outputs],
            )
        )
    return refresh_impact(
        spark, tables.folder, CsvFolder(release.path, multiline=True)
    ).selectExpr(
        "table_name",
        "unchanged + changed + gone AS rows",
        "unchanged",
        "changed AS altered",
        "gone AS lost",
    )
