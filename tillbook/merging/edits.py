"""UPDATE, DELETE and INSERT for Parquet tables, run as Spark queries with constraint checks.

Only the top-level structure of a statement is parsed here. Its conditions, values and queries are
Spark SQL, and may read any of the tables::

    UPDATE table SET column = value [, ...] [WHERE condition]
    DELETE FROM table [WHERE condition]
    INSERT INTO table (column [, ...]) query
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame

from tillbook.operators.joins import ChangedKeys
from tillbook.reporting.script import create_view
from tillbook.reporting.script_file import mask_comments_and_quotes, split_top_level
from tillbook.schema import LOAD_ORDER, TABLE_ALIASES, Table
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import Tables

_DML_PREFIX = re.compile(
    r"\s*(UPDATE|DELETE\s+FROM|INSERT\s+INTO)\s+(\w+)", re.IGNORECASE
)
_ASSIGNMENT_TARGET = re.compile(r"\s*(\w+)\s*=")
_COLUMN_LIST = re.compile(r"\s*\(([\w\s,]+)\)")
_TABLES = {table.name: table for table in LOAD_ORDER}


class ConstraintViolation(ValueError):
    """Raised when a statement would violate a constraint. Existing violations are ignored."""


class StagedTables:
    """The nine tables with uncommitted changes applied. Only affected rows are materialized."""

    def __init__(self, tables: Tables):
        self._session = tables.spark
        self._rows = {name: tables[name] for name in _TABLES}
        self.changed: dict[str, DataFrame] = {}
        for table in LOAD_ORDER:
            create_view(table, self._rows[table.name])

    def apply(self, statement: str) -> int:
        """Execute a statement and return the number of rows deleted, updated or inserted."""
        prefix_match = _DML_PREFIX.match(mask_comments_and_quotes(statement))
        name = prefix_match and TABLE_ALIASES.get(
            prefix_match[2].lower(), prefix_match[2].lower()
        )
        if name not in _TABLES:
            raise ValueError(
                "Expected UPDATE, DELETE FROM or INSERT INTO one of the nine tables."
            )
        handler = {"u": self._update, "d": self._delete, "i": self._insert}[
            prefix_match[1][0].lower()
        ]
        affected_df, result_df = handler(
            _TABLES[name], prefix_match[2], statement[prefix_match.end() :]
        )
        if count := affected_df.count():
            self._rows[name] = self.changed[name] = result_df.select(
                _TABLES[name].columns
            )
            create_view(_TABLES[name], result_df)
        return count

    def _delete(
        self, table: Table, view: str, clauses: str
    ) -> tuple[DataFrame, DataFrame]:
        unexpected, condition = _split_at_where(clauses)
        if mask_comments_and_quotes(unexpected).strip():
            raise ValueError(f"Expected WHERE before {unexpected.strip()}.")
        deleted_keys = self._stored(
            f"SELECT {', '.join(table.key)} FROM {view} WHERE {condition}"
        )
        for child in LOAD_ORDER:
            for field in (
                field for field in child.references if field.parent == table.name
            ):
                referencing_df = ChangedKeys(deleted_keys, field.name).rows_of(
                    self._rows[child.name]
                )
                _raise_on_violations(
                    referencing_df.select(field.name),
                    f"{child.name} still names a deleted row",
                )
        return deleted_keys, self._without(table, deleted_keys)

    def _update(
        self, table: Table, view: str, clauses: str
    ) -> tuple[DataFrame, DataFrame]:
        set_clause, condition = _split_at_where(clauses)
        assignments = _parse_assignments(set_clause, table)
        column_exprs = {name: assignments.get(name, name) for name in table.columns}
        select_list = f"{_typed_select_list(table, column_exprs)}, struct({', '.join(assignments)}) AS before"
        updated_df = self._stored(f"SELECT {select_list} FROM {view} WHERE {condition}")
        changed_by_column = {
            name: updated_df.filter(f"NOT {name} <=> before.{name}")
            for name in assignments
        }
        self._check(table, changed_by_column)
        return updated_df, self._without(table, updated_df).unionByName(
            updated_df.drop("before")
        )

    def _insert(
        self, table: Table, _view: str, clauses: str
    ) -> tuple[DataFrame, DataFrame]:
        columns_match = _COLUMN_LIST.match(mask_comments_and_quotes(clauses))
        columns = re.findall(r"\w+", columns_match[1].lower()) if columns_match else []
        if not columns or not set(columns) <= set(table.columns):
            raise ValueError(f"INSERT needs a list of columns from {table.columns}.")
        column_exprs = {
            name: name if name in columns else "NULL" for name in table.columns
        }
        subquery = (
            f"({clauses[columns_match.end() :]}\n) AS given({', '.join(columns)})"
        )
        inserted_df = self._stored(
            f"SELECT {_typed_select_list(table, column_exprs)} FROM {subquery}"
        )
        self._check(table, dict.fromkeys(table.columns, inserted_df))
        existing_df = self._rows[table.name]
        candidates_df = (
            ChangedKeys(inserted_df, table.spread_column)
            .rows_of(existing_df)
            .unionByName(inserted_df)
        )
        _raise_on_violations(
            candidates_df.groupBy(*table.key).count().filter("count > 1"),
            "A key would be repeated",
        )
        return inserted_df, existing_df.unionByName(inserted_df)

    def _check(self, table: Table, changed_by_column: Mapping[str, DataFrame]) -> None:
        """Validate each column's constraints on the rows where its value is new or changed."""
        for field in (
            field for field in table.fields if field.name in changed_by_column
        ):
            name = field.name
            df = changed_by_column[field.name]
            if name in table.required_columns:
                _raise_on_violations(
                    df.filter(f"{name} IS NULL").select(*table.key),
                    f"{name} is required",
                )
            if field.max_length:
                too_long_df = df.filter(f"length({name}) > {field.max_length}")
                _raise_on_violations(
                    too_long_df.select(*table.key), f"{name} is too long"
                )
            if field.parent:
                foreign_keys = df.select(name).dropna().distinct()
                orphan_keys = foreign_keys.join(
                    self._rows[field.parent], name, "left_anti"
                )
                _raise_on_violations(orphan_keys, f"{field.parent} has no such row")

    def _stored(self, query: str) -> DataFrame:
        return materialize(self._session.sql(query))

    def _without(self, table: Table, affected_df: DataFrame) -> DataFrame:
        return self._rows[table.name].join(affected_df, list(table.key), "left_anti")


def _split_at_where(clauses: str) -> tuple[str, str]:
    before_where, *conditions = split_top_level(clauses, r"\bWHERE\b")
    return before_where, " WHERE ".join(conditions) if conditions else "true"


def _parse_assignments(set_clause: str, table: Table) -> dict[str, str]:
    """Parse a SET clause into a mapping of column name to SQL expression."""
    prefix, *assignments = split_top_level(set_clause, r"^\s*SET\b|,")
    column_exprs = {}
    for assignment in assignments:
        if target_match := _ASSIGNMENT_TARGET.match(
            mask_comments_and_quotes(assignment)
        ):
            column_exprs[target_match[1].lower()] = assignment[target_match.end() :]
    if prefix or not 0 < len(column_exprs.keys() & set(table.value_columns)) == len(
        assignments
    ):
        raise ValueError(
            f"Expected SET column = value, once each, for {table.value_columns}."
        )
    return column_exprs


def _typed_select_list(table: Table, column_exprs: Mapping[str, str]) -> str:
    """Build a select list that casts every column to its declared type.

    The newline terminates any trailing SQL comment in an expression.
    """
    return ", ".join(
        f"CAST({column_exprs[f.name]}\n AS {f.type}) AS {f.name}" for f in table.fields
    )


def _raise_on_violations(violations: DataFrame, message: str) -> None:
    if example := violations.first():
        raise ConstraintViolation(f"{message}: {example.asDict()}")
