"""Query result previews: the first rows as truncated strings, plus the total row count."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillbook.sources.scratch import materialize, workspace

PREVIEW_ROWS = 20
CELL_WIDTH = 30


def format_cells(df: DataFrame) -> DataFrame:
    """Format each row as a ``cells`` array of truncated strings, rendering nulls as "NULL"."""
    # Rename columns by position, since a query may return duplicate column names.
    column_names = [f"column_{index}" for index in range(len(df.columns))]
    cells_sql = ", ".join(f"coalesce(string({name}), 'NULL')" for name in column_names)
    truncate_sql = (
        f"IF(length(text) > {CELL_WIDTH}, left(text, {CELL_WIDTH - 3}) || '...', text)"
    )
    return df.toDF(*column_names).selectExpr(
        f"transform(array({cells_sql}), text -> {truncate_sql}) AS cells"
    )


@dataclass(frozen=True)
class Preview:
    """The first rows of a result. ``str()`` renders them as a table with a row count footer."""

    columns: list[str]
    rows: list[list[str]]
    total_rows: int

    def __str__(self) -> str:
        if not self.rows:
            return "(no rows)"
        widths = [max(map(len, column)) for column in zip(self.columns, *self.rows)]
        separator = ["-" * width for width in widths]
        lines = [
            "  ".join(map(str.ljust, cells, widths)).rstrip()
            for cells in (self.columns, separator, *self.rows)
        ]
        prefix = (
            f"first {len(self.rows)} of " if self.total_rows > len(self.rows) else ""
        )
        noun = "row" if self.total_rows == 1 else "rows"
        return "\n".join([*lines, f"({prefix}{self.total_rows} {noun})"])


def preview(df: DataFrame) -> Preview:
    """Materialize the full result once and return its first rows and total row count.

    Calling ``take`` or ``count`` alone would skip evaluating some cells and hide their errors.
    """
    indexed_df = format_cells(df).selectExpr(
        "cells", "monotonically_increasing_id() AS place"
    )
    with workspace(df.sparkSession) as scratch_dir:
        materialized_df = materialize(indexed_df, scratch_dir)
        first_rows = [
            row.cells for row in materialized_df.orderBy("place").take(PREVIEW_ROWS)
        ]
        return Preview(df.columns, first_rows, materialized_df.count())
