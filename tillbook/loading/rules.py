"""Convert a table's records to typed columns and validate them against its constraints.

A validated record has the table's typed columns, ``file_id``, ``line_no``, the raw ``line`` and a
``reason``: its first validation failure, or null if it is valid. Steps flag records instead of
dropping them, so they chain into a single plan that reads and converts the text once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.cells import convert, is_missing, get_conversion_error_rule
from tillbook.operators.keyed import flag_first
from tillbook.schema import Field, Table
from tillbook.sources.delivery import FILE_ORDER, Delivery

REJECT_COLUMNS = [*FILE_ORDER, "reason", "line"]
IS_SOUND = "reason IS NULL"


def validate_cells(delivery: Delivery, table: Table) -> DataFrame:
    """Convert a table's records to typed columns and flag those with invalid cells.

    The reject reasons, in order of precedence, are "broken_file", "type", "required" and "length".
    Columns missing from the file are null.
    """
    field_positions = [
        (field, f"positions[{index}]") for index, field in enumerate(table.fields)
    ]
    text_exprs = [
        f"get(cells, {position}) AS {field.name}_text"
        for field, position in field_positions
    ]
    value_exprs = [
        f"{_cell_value_sql(field, position)} AS {field.name}"
        for field, position in field_positions
    ]
    missing_required = _any_of(
        f"{name} IS NULL AND {is_missing(f'{name}_text')}"
        for name in table.required_columns
    )
    reason = f"""
        CASE WHEN status != 'ok' THEN 'broken_file'
             WHEN {_any_invalid_cell_sql(table, "type")} THEN 'type'
             WHEN {missing_required} THEN 'required'
             WHEN {_any_invalid_cell_sql(table, "length")} THEN 'length' END"""
    return (
        delivery.of_table(table)
        .records()
        .selectExpr("*", *text_exprs)
        .selectExpr("*", *value_exprs)
        .selectExpr(*table.columns, *FILE_ORDER, "line", f"{reason} AS reason")
    )


def check_references(
    records: DataFrame, table: Table, rows_of: Callable[[str], DataFrame]
) -> DataFrame:
    """Flag valid records as "reference" if a foreign key has no match in ``rows_of(parent)``.

    Null foreign keys pass. A foreign key that is part of the primary key is joined last, so the
    duplicate key check can reuse its shuffle.
    """
    joined = records
    for field in sorted(
        table.references, key=lambda field: field.name == table.spread_column
    ):
        parent_keys = rows_of(field.parent).selectExpr(
            field.name, f"true AS {field.name}_known"
        )
        joined = joined.join(parent_keys, field.name, "left")
    is_orphan = _any_of(
        f"{field.name} IS NOT NULL AND {field.name}_known IS NULL"
        for field in table.references
    )
    return _with_reject_reason(joined, table, is_orphan, "reference")


def flag_existing_keys(
    records: DataFrame, table: Table, loaded: DataFrame
) -> DataFrame:
    """Flag valid records as "duplicate" if their key already exists in ``loaded``."""
    joined = records.join(
        loaded.selectExpr(*table.key, "true AS taken"), list(table.key), "left"
    )
    return _with_reject_reason(joined, table, "taken", "duplicate")


def flag_duplicate_keys(
    records: DataFrame, table: Table, hot: bool, predicate: str = IS_SOUND
) -> DataFrame:
    """Flag valid records as "duplicate" if their key occurs earlier in file order.

    Only earlier records that match ``predicate`` count. Set ``hot`` if the data may be skewed, with
    a single key holding a large share of the records.
    """
    flagged = flag_first(
        records.withColumn("first", F.expr(predicate)), table.key, FILE_ORDER, hot
    )
    return _with_reject_reason(flagged, table, "NOT first", "duplicate")


def clear_valid_raw_lines(records: DataFrame) -> DataFrame:
    """Null out the raw text of valid records, which is not needed once validation is complete."""
    return records.withColumn("line", F.expr(f"IF({IS_SOUND}, NULL, line)"))


def filter_valid(records: DataFrame) -> DataFrame:
    return records.filter(IS_SOUND)


def select_valid_rows(records: DataFrame, table: Table) -> DataFrame:
    return filter_valid(records).selectExpr(*table.columns)


def select_rejects(records: DataFrame) -> DataFrame:
    """Return the source location, reject reason and raw text of each invalid record."""
    return records.filter(f"NOT {IS_SOUND}").selectExpr(*REJECT_COLUMNS)


def _cell_value_sql(field: Field, position: str) -> str:
    """Build the SQL expression that converts a cell to its field's type.

    Only strings need a null marker check, since no marker parses as a number, a date or false.
    """
    text_col = f"{field.name}_text"
    if field.type == "string":
        return f"IF({is_missing(text_col)}, NULL, {convert(text_col, field.type, field.max_length)})"
    if field.type == "boolean":
        # A missing boolean defaults to true, but is null if the file has no such column.
        return f"IF({position} IS NULL, NULL, {convert(text_col, field.type)})"
    return convert(text_col, field.type)


def _with_reject_reason(
    records: DataFrame, table: Table, condition: str, reason: str
) -> DataFrame:
    reason_expr = f"coalesce(reason, IF({condition}, '{reason}', NULL)) AS reason"
    return records.selectExpr(*table.columns, *FILE_ORDER, "line", reason_expr)


def _any_invalid_cell_sql(table: Table, rule: str) -> str:
    return _any_of(
        f"{field.name} IS NULL AND NOT {is_missing(f'{field.name}_text')}"
        for field in table.fields
        if get_conversion_error_rule(field.type) == rule
    )


def _any_of(conditions: Iterable[str]) -> str:
    return " OR ".join(f"({condition})" for condition in conditions) or "false"
