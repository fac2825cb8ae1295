"""Incrementally load late-arriving files without a full reload."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.loading import rules
from tillbook.loading.checker import DeliveryValidator, union_rejects
from tillbook.loading.refresh import read_rejects
from tillbook.operators.concurrent import run_in_dependency_order
from tillbook.operators.keyed import union_all
from tillbook.schema import LOAD_ORDER, Table
from tillbook.sources.delivery import (
    FILE_KEY,
    FILE_EXTENT,
    FILE_ORDER,
    Delivery,
    Source,
    open_delivery,
)
from tillbook.sources.releases import new_release
from tillbook.sources.scratch import materialize, temporaries
from tillbook.sources.tables import Tables, local_table

_WAITING = "reason = 'reference'"
_OUTCOMES = "table_name string, file_id bigint, line_no bigint, outcome string"


def retry_rejects(spark: SparkSession, data_dir: str, source: Source) -> DataFrame:
    """Load late-arriving files into an existing warehouse and retry its foreign key rejects.

    New files in ``source`` and all existing "reference" rejects are validated as in a full load,
    parent tables first, against everything loaded so far. Existing rows are never overwritten. The
    updated tables and remaining rejects are published atomically, so an interrupted run is safe to
    retry. Returns the ``outcome`` of each retried record: "loaded", "reference" or "duplicate".
    """
    tables = Tables(spark, data_dir)
    if tables.folder_of("rejects") != tables.folder_of("source_files"):
        raise FileNotFoundError(
            f"The rejects in {data_dir} are those of a merge, not of a load."
        )
    rejects = read_rejects(spark, tables.folder)
    known_files = tables["source_files"]
    retryable_rejects = rejects.filter(_WAITING)
    validated: dict[str, DataFrame] = {}

    with temporaries(spark), new_release(spark, data_dir) as release:
        late_delivery = _select_new_files(
            open_delivery(spark, source, LOAD_ORDER), known_files
        )
        delivery = _append_rejects(late_delivery, retryable_rejects, known_files)
        validator = DeliveryValidator(delivery)

        def append_valid_rows(
            table: Table, rows_of: Callable[[str], DataFrame]
        ) -> DataFrame:
            existing_df = tables[table.name]
            if not validator.has_records(table):
                return existing_df
            validated[table.name] = validator.table(table, rows_of, loaded=existing_df)
            new_df = rules.select_valid_rows(validated[table.name], table)
            return (
                existing_df
                if new_df.isEmpty()
                else release.write(table.name, existing_df.union(new_df))
            )

        run_in_dependency_order(spark, LOAD_ORDER, append_valid_rows)
        outcomes = [
            df.selectExpr(
                f"'{name}' AS table_name",
                *FILE_ORDER,
                "coalesce(reason, 'loaded') AS outcome",
            )
            for name, df in validated.items()
        ]
        outcomes = union_all([local_table(spark, [], _OUTCOMES), *outcomes])
        permanent_rejects = rejects.filter(f"NOT {_WAITING}")
        outputs = {
            "rejects": (
                permanent_rejects.unionByName(union_rejects(validated))
                if validated
                else permanent_rejects
            ),
            "source_files": union_all([known_files, late_delivery.files]),
            "retried_records": outcomes.join(
                retryable_rejects, [*FILE_KEY, "line_no"], "left_semi"
            ),
        }
        written = release.write_all(outputs, partition_by={"rejects": ["table_name"]})
    return written["retried_records"]


def _select_new_files(delivery: Delivery, known_files: DataFrame) -> Delivery:
    """Filter a delivery to the files that have not been processed yet.

    Landed files are matched by ID. Files from a directory are matched by path and get unused IDs.
    """
    if "path" not in delivery.files.columns:
        return replace(
            delivery, files=delivery.files.join(known_files, FILE_KEY, "left_anti")
        )
    files = (
        delivery.files.join(known_files, "path", "left_anti")
        if "path" in known_files.columns
        else delivery.files
    )
    new_file_id = F.col("file_id") + (known_files.agg(F.max("file_id")).first()[0] or 0)
    return replace(
        delivery,
        lines=delivery.lines.withColumn("file_id", new_file_id),
        files=files.withColumn("file_id", new_file_id),
    )


def _append_rejects(
    delivery: Delivery, rejects: DataFrame, known_files: DataFrame
) -> Delivery:
    """Append rejects to a delivery as lines of their original files.

    Their text is already decoded, so those files are marked as UTF-8.
    """
    reject_lines = rejects.selectExpr(*FILE_KEY, "line_no", "binary(line) AS raw_line")
    files = known_files.join(rejects.select(*FILE_KEY).distinct(), FILE_KEY)
    files = materialize(
        union_all([delivery.files, files.withColumn("encoding", F.lit("utf-8"))])
    )
    late_lines = delivery.join_files(
        delivery.lines, delivery.files.select(*FILE_EXTENT)
    ).select(reject_lines.columns)
    return Delivery(late_lines.union(reject_lines), files, files.count())
