"""Data quality checks that let suppliers and recipients validate a delivery without loading it."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions import cells, csv_text
from tillbook.functions.money import coalesce_zero
from tillbook.operators.keyed import first_per_key, top_n_per_key
from tillbook.schema import LOAD_ORDER
from tillbook.sources.delivery import (
    FILE_KEY,
    FILE_ORDER,
    Delivery,
    Source,
    cell_at,
    open_delivery,
)
from tillbook.sources.scratch import keeps_only_result, materialize
from tillbook.sources.tables import local_table

CELL_CLASSES = ("absent", "missing", "unfit", "altered", "clean")

# Tagging each cell with its column's index in this list is cheaper than table and column names.
_COLUMNS = [(table, field) for table in LOAD_ORDER for field in table.fields]
_TYPES = sorted({field.type for _, field in _COLUMNS})


@keeps_only_result
def audit_source_files(spark: SparkSession, source: Source) -> DataFrame:
    """Return each file's encoding, status, record count and header mismatches with the schema.

    ``first_bad_line`` is the line number of the first record that is malformed or has more cells
    than the header. Like the two header counts, it is null if there is no table or header to
    validate against.
    """
    delivery = open_delivery(spark, source)
    first_bad_lines = (
        delivery.of_files(
            "status IN ('bad_header', 'bad_record') AND header IS NOT NULL"
        )
        .records()
        .filter(f"{csv_text.count_cells('line')} > header_width")
        .groupBy(*FILE_KEY)
        .agg(F.min("line_no").alias("first_bad_line"))
    )
    return delivery.files.select(
        *FILE_KEY, "encoding", "status", "records", "unknown_columns", "absent_columns"
    ).join(first_bad_lines, FILE_KEY, "left")


@keeps_only_result
def preview_source_files(spark: SparkSession, source: Source) -> DataFrame:
    """Return the column names and first record of each delivered file."""
    delivery = open_delivery(spark, source)
    # Three lines suffice: only a bare byte order mark and the header can precede the first record.
    first_lines = top_n_per_key(
        delivery.lines.filter("length(raw_line) > 0"), FILE_KEY, ["line_no"], 3, "no"
    )
    records = (
        replace(delivery, lines=first_lines)
        .records()
        .select(*FILE_KEY, "line_no", "line")
    )
    first_records = first_per_key(records, FILE_KEY, ["line_no"])
    return delivery.files.join(first_records, FILE_KEY, "left").selectExpr(
        *FILE_KEY,
        "status",
        "array_join(header, ', ') AS columns",
        "line_no AS first_line_no",
        "line AS first_record",
    )


@keeps_only_result
def profile_source_columns(spark: SparkSession, source: Source) -> DataFrame:
    """Count the cells of well-formed files by cleansing outcome, for each declared column.

    A cell is *absent* if its file lacks the column, *missing* if it holds a null marker, *unfit* if
    conversion fails, *altered* if it loses a fraction or trailing spaces, and *clean* otherwise.
    """
    profile = (
        _classify_cells(open_delivery(spark, source, LOAD_ORDER))
        .groupBy("column_no")
        .agg(
            F.count("*").alias("records"),
            *[F.expr(f"count_if(class = '{name}') AS {name}") for name in CELL_CLASSES],
            F.max(F.length("cell")).alias("max_length"),
        )
    )
    counts = [coalesce_zero(name).alias(name) for name in ("records", *CELL_CLASSES)]
    return (
        _declared_columns(spark)
        .join(profile, "column_no", "left")
        .select("table_name", "column_name", *counts, "max_length")
    )


@keeps_only_result
def cell_rule_violations(spark: SparkSession, source: Source) -> DataFrame:
    """Return cells in well-formed files that violate the "type", "required" or "length" rule."""
    return (
        _classify_cells(open_delivery(spark, source, LOAD_ORDER))
        .selectExpr(
            *FILE_KEY,
            "line_no",
            "column_name",
            """CASE WHEN cell IS NULL THEN IF(required, 'required', NULL)
                    WHEN class = 'unfit' THEN rule_if_unfit END AS rule""",
            "cell",
        )
        .filter("rule IS NOT NULL")
    )


@keeps_only_result
def duplicate_primary_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate primary keys in well-formed files, compared numerically (7 equals 007).

    ``versions`` counts a key's distinct records: 1 means exact duplicates, and more means a
    conflict that needs manual resolution. The reported location is the first record in file order.
    """
    key_columns = ["table_name", "key_size", "key_1", "key_2"]
    records = _build_keyed_records(open_delivery(spark, source, LOAD_ORDER))
    duplicate_keys = materialize(
        records.groupBy(*key_columns).count().filter("count > 1").select(key_columns)
    )
    # Both distinct counts share one partial aggregation, which reduces skew from hot keys.
    return (
        records.join(duplicate_keys, key_columns)
        .groupingSets(
            [[*key_columns, "file_id"], [*key_columns, "content"]],
            *key_columns,
            "file_id",
            "content",
        )
        .agg(F.expr("count(*) AS records"), F.expr("min(line_no) AS line_no"))
        .groupBy(
            "table_name", "key_1", F.expr("IF(key_size = 2, key_2, NULL) AS key_2")
        )
        .agg(
            F.expr("sum(records) FILTER (WHERE file_id IS NOT NULL) AS copies"),
            F.expr("count(file_id) AS files"),
            F.expr("count(content) AS versions"),
            F.expr("min(file_id) AS first_file_id"),
            F.expr("min_by(line_no, file_id) AS first_line_no"),
        )
    )


def _build_keyed_records(delivery: Delivery) -> DataFrame:
    """Return all tables' records in a common schema: the typed key, and the rest as ``content``.

    Assumes every primary key is the first one or two columns of its table, all of type bigint.
    """
    composite_key_tables = ", ".join(
        f"'{table.name}'" for table in LOAD_ORDER if len(table.key) == 2
    )
    max_columns = max(len(table.fields) for table in LOAD_ORDER)
    first_cell, second_cell, *other_cells = [
        cell_at(f"get(positions, {index})") for index in range(max_columns)
    ]
    return (
        delivery.unbroken()
        .records()
        .selectExpr(
            "*", f"IF(table_name IN ({composite_key_tables}), 2, 1) AS key_size"
        )
        # The generator blocks pushdown of the join's null filter, which would re-split each line.
        .selectExpr("*", f"stack(1, {first_cell}, {second_cell}) AS (cell_1, cell_2)")
        .selectExpr(
            *FILE_KEY,
            "line_no",
            "key_size",
            f"{cells.to_integer('cell_1', 'bigint')} AS key_1",
            f"IF(key_size = 2, {cells.to_integer('cell_2', 'bigint')}, 0) AS key_2",
            f"array(IF(key_size = 2, NULL, cell_2), {', '.join(other_cells)}) AS content",
        )
    )


def _declared_columns(spark: SparkSession) -> DataFrame:
    return local_table(
        spark,
        [
            (
                column_no,
                table.name,
                field.name,
                _TYPES.index(field.type),
                field.max_length,
                field.name in table.required_columns,
                cells.get_conversion_error_rule(field.type),
            )
            for column_no, (table, field) in enumerate(_COLUMNS)
        ],
        "column_no int, table_name string, column_name string, type_no int, length_limit int,"
        " required boolean, rule_if_unfit string",
    )


def _classify_cells(delivery: Delivery) -> DataFrame:
    """Classify all tables' cells in one pass, returning one row per record and declared column."""
    is_convertible = _case_by_type_sql(
        lambda type_: f"{cells.convert('cell', type_, 'length_limit')} IS NOT NULL"
    )
    is_lossy = _case_by_type_sql(
        lambda type_: cells.is_lossy_conversion("cell", type_, "length_limit")
    )
    offset_branches = " ".join(
        f"WHEN '{table.name}' THEN {_COLUMNS.index((table, table.fields[0]))}"
        for table in LOAD_ORDER
    )
    # Safe to broadcast: the column metadata is fixed by the schema at about fifty rows.
    column_metadata = F.broadcast(_declared_columns(delivery.lines.sparkSession))
    return (
        delivery.unbroken()
        .records()
        .selectExpr("*", f"CASE table_name {offset_branches} END AS offset")
        .selectExpr(
            *FILE_ORDER, "cells", "offset", "posexplode(positions) AS (place, position)"
        )
        .selectExpr(
            "*", "offset + place AS column_no", f"{cell_at('position')} AS cell"
        )
        .join(column_metadata, "column_no")
        .selectExpr(
            "*",
            f"""CASE WHEN position IS NULL THEN 'absent' WHEN cell IS NULL THEN 'missing'
                     WHEN NOT {is_convertible} THEN 'unfit' WHEN {is_lossy} THEN 'altered'
                     ELSE 'clean' END AS class""",
        )
    )


def _case_by_type_sql(build_condition: Callable[[str], str]) -> str:
    branches = " ".join(
        f"WHEN {type_no} THEN {build_condition(type_)}"
        for type_no, type_ in enumerate(_TYPES)
    )
    return f"(CASE type_no {branches} END)"
