"""Dry runs of the full load that report what would fail or change without publishing anything."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.loading import rules
from tillbook.loading.checker import DeliveryValidator
from tillbook.loading.counts import sum_counts_by_table
from tillbook.operators.keyed import (
    first_per_key,
    full_outer_join_by_key,
    top_n_per_key,
    union_all,
)
from tillbook.schema import LOAD_ORDER
from tillbook.sources.delivery import (
    FILE_KEY,
    FILE_EXTENT,
    FILE_ORDER,
    Source,
    open_delivery,
)
from tillbook.sources.scratch import keeps_only_result, materialize
from tillbook.sources.tables import Tables

_PARENT = ["parent_table", "parent_key"]


@keeps_only_result
def first_load_errors(
    spark: SparkSession, source: Source, errors_per_file: int = 5
) -> DataFrame:
    """Dry-run the full load and return the first rejected records per file, skipping broken files.

    ``row_index`` is the record's zero-based position in its file, as a DataFrame library would
    number it. ``file_failed`` and ``file_loaded`` are counted over all records in the file.
    """
    delivery = open_delivery(spark, source, LOAD_ORDER)
    records = union_all(
        df.selectExpr(f"'{name}' AS table_name", *FILE_ORDER, "reason")
        for name, df in DeliveryValidator(delivery, keep_lines=False)
        .tables(LOAD_ORDER)
        .items()
    )
    failures = records.filter("reason != 'broken_file'")
    first_failures = (
        top_n_per_key(failures, FILE_KEY, ["line_no"], errors_per_file, "error_no")
        .groupBy(*FILE_KEY)
        .agg(
            F.expr(
                "sort_array(collect_list(struct(error_no, line_no, reason))) AS errors"
            )
        )
        .join(delivery.files.select(*FILE_EXTENT), FILE_KEY)
    )
    # Count the records preceding each reported error to avoid numbering a whole file in one task.
    preceding_counts = [
        f"count_if(line_no < get(errors, {n}).line_no)" for n in range(errors_per_file)
    ]
    return (
        delivery.join_files(records, materialize(first_failures))
        .groupBy(*FILE_KEY, "errors")
        .agg(
            F.expr(f"array({', '.join(preceding_counts)}) AS ahead"),
            F.expr("count(reason) AS file_failed"),
            F.expr("count_if(reason IS NULL) AS file_loaded"),
        )
        .selectExpr("*", "inline(errors)")
        .withColumn("row_index", F.expr("ahead[error_no - 1]"))
        .select(
            *FILE_KEY,
            "error_no",
            "line_no",
            "row_index",
            "reason",
            "file_failed",
            "file_loaded",
        )
    )


def find_unresolved_references(spark: SparkSession, source: Source) -> DataFrame:
    """Dry-run the full load and list the missing parent rows that cause foreign key rejections.

    Results are sorted by ``blocked_records`` descending, so the highest-impact fixes come first.
    ``cause`` is the rejection reason of the parent's first record, located by ``file_id`` and
    ``line_no``. If the parent is absent or only in broken files, the cause is "not_delivered".
    """
    return _find_missing_parents(spark, source).orderBy(
        F.desc("blocked_records"), *_PARENT
    )


@keeps_only_result
def refresh_impact(
    spark: SparkSession, data_dir: str, source: Source | None = None
) -> DataFrame:
    """Dry-run the full load and count the new, changed, unchanged and deleted rows per table.

    A full refresh replaces everything, so rows missing from an incomplete delivery are reported as
    ``gone``. Files are read from ``source``, which defaults to ``data_dir``.
    """
    tables = Tables(spark, data_dir)
    validated = _dry_run_load(spark, data_dir if source is None else source)
    comparisons = []
    for table in LOAD_ORDER:
        incoming_df = rules.select_valid_rows(validated[table.name], table)
        comparisons.append(
            full_outer_join_by_key(
                tables[table.name], incoming_df, table.key
            ).selectExpr(
                f"'{table.name}' AS table_name",
                "int(stored IS NULL) AS new",
                "int(stored != incoming) AS changed",
                "int(stored = incoming) AS unchanged",
                "int(incoming IS NULL) AS gone",
            )
        )
    return sum_counts_by_table(*comparisons)


@keeps_only_result
def _find_missing_parents(spark: SparkSession, source: Source) -> DataFrame:
    references = [(table, field) for table in LOAD_ORDER for field in table.references]
    key_by_parent = {field.parent: field.name for _, field in references}

    def select_parent_keys(df: DataFrame, parent_table: str) -> DataFrame:
        key_exprs = [
            f"'{parent_table}' AS parent_table",
            f"{key_by_parent[parent_table]} AS parent_key",
        ]
        return df.selectExpr(*key_exprs, *FILE_ORDER, "reason").filter(
            "parent_key IS NOT NULL"
        )

    validated = _dry_run_load(spark, source)
    referenced_parents = (
        union_all(
            select_parent_keys(validated[table.name], field.parent)
            for table, field in references
        )
        .filter("reason = 'reference'")
        .groupBy(*_PARENT)
        .agg(F.expr("count(*) AS blocked_records"))
    )
    delivered_parents = union_all(
        select_parent_keys(validated[name], name) for name in key_by_parent
    )
    valid_first_order = [F.expr(f"NOT {rules.IS_SOUND}"), *FILE_ORDER]
    parent_statuses = first_per_key(
        delivered_parents.filter("NOT reason <=> 'broken_file'"),
        _PARENT,
        valid_first_order,
    )
    cause = "IF(file_id IS NULL, 'not_delivered', reason) AS cause"
    return (
        referenced_parents.join(parent_statuses, _PARENT, "left")
        .selectExpr(*_PARENT, "blocked_records", cause, *FILE_ORDER)
        .filter("cause IS NOT NULL")
    )


def _dry_run_load(spark: SparkSession, source: Source) -> dict[str, DataFrame]:
    return DeliveryValidator(
        open_delivery(spark, source, LOAD_ORDER), keep_lines=False
    ).tables(LOAD_ORDER)
