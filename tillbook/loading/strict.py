"""Strict load mode, in which each file is accepted or rejected as a whole."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillbook.loading import rules
from tillbook.loading.checker import DeliveryValidator, union_rejects
from tillbook.operators.concurrent import run_in_dependency_order
from tillbook.schema import LOAD_ORDER, Table
from tillbook.sources.delivery import FILE_KEY, Delivery, Source, open_delivery
from tillbook.sources.releases import new_release
from tillbook.sources.scratch import materialize, temporaries


def load_files_strict(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Rebuild the nine tables from fully valid files only, and return each file's outcome.

    A file is rejected if any record has an invalid cell, references a row that is not in a loaded
    file, or duplicates the key of any earlier record in a readable file, even a rejected one. The
    release also includes ``file_outcomes`` and, in ``faults``, the offending records.
    """
    with temporaries(spark), new_release(spark, target) as release:
        delivery = open_delivery(spark, source, LOAD_ORDER)
        validator = DeliveryValidator(delivery)
        validated: dict[str, DataFrame] = {}

        def load_valid_files(
            table: Table, rows_of: Callable[[str], DataFrame]
        ) -> DataFrame:
            records = validator.table(
                table, rows_of, repeats_among="NOT reason <=> 'broken_file'"
            )
            validated[table.name] = records
            rejected_file_ids = materialize(
                rules.select_rejects(records).select("file_id").distinct()
            )
            return records.join(rejected_file_ids, "file_id", "left_anti").selectExpr(
                *table.columns
            )

        loaded = run_in_dependency_order(spark, LOAD_ORDER, load_valid_files)
        faults = union_rejects(validated).filter("reason != 'broken_file'")
        written = release.write_all(
            {
                **loaded,
                "faults": faults,
                "file_outcomes": _summarize_file_outcomes(delivery, faults),
            },
            partition_by={"faults": ["table_name"]},
        )
    return written["file_outcomes"]


def _summarize_file_outcomes(delivery: Delivery, faults: DataFrame) -> DataFrame:
    is_accepted = "status = 'ok' AND count IS NULL"
    return delivery.files.join(
        faults.groupBy(*FILE_KEY).count(), FILE_KEY, "left"
    ).selectExpr(
        *FILE_KEY,
        f"IF({is_accepted}, 'loaded', 'refused') AS status",
        "records",
        f"IF({is_accepted}, records, 0) AS rows_written",
    )
