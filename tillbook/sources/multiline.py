"""Reassemble CSV records whose quoted cells contain line breaks.

Whether a line starts inside a quote depends on all preceding lines, which is why Spark's built-in
reader parses such a file in a single task. However, a line can only preserve, toggle or reset the
quote state. The state after a line is therefore the parity of the toggles since the last reset,
which can be computed as a distributed running sum.

A quoted cell belongs to one record however many lines it spans, but no task collects an unbounded
record. A cell with more line breaks than the maximum column length is too long for any column, and
a record with more cells than the widest table invalidates its file. Lines beyond these two limits
cannot affect validation, so they are kept as separate *overflow* rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.csv_text import ends_inside_quote, stays_inside_quote
from tillbook.operators.joins import prepare_for_skew_join
from tillbook.operators.keyed import first_per_key
from tillbook.operators.ordered import OrderedGroups
from tillbook.schema import LOAD_ORDER
from tillbook.sources.scratch import materialize

_MAX_SIGNIFICANT_LINES = 1 + max(
    field.max_length or 0 for table in LOAD_ORDER for field in table.fields
)
_MAX_SIGNIFICANT_CELLS = 1 + max(len(table.fields) for table in LOAD_ORDER)

_LINE_KEY = ["file_id", "line_no"]
_TEXT = "string(raw_line)"


def merge_multiline_records(lines: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Merge each record into one row with its first line's number. Lines must be contiguous.

    Also return the overflow lines with their ``record_line_no``, or None if no line ends inside a
    quote.
    """
    if lines.filter(ends_inside_quote(_TEXT)).isEmpty():
        return lines, None
    line_mapping = materialize(_parts(_find_multiline_cells(lines)))
    record_lines = materialize(lines.join(line_mapping, _LINE_KEY))
    overflow = record_lines.filter("NOT telling")
    # A single non-UTF-8 line determines the encoding of its whole file, so it is also significant.
    first_non_utf8 = first_per_key(
        overflow.filter(f"NOT is_valid_utf8({_TEXT})"), ["file_id"], ["line_no"]
    )
    sorted_lines_expr = (
        f"array_sort(collect_list(struct(line_no, {_TEXT} AS text))).text"
    )
    merged = (
        record_lines.filter("telling")
        .union(first_non_utf8)
        .groupBy("file_id", "table_name", F.col("record_line_no").alias("line_no"))
        .agg(F.expr(rf"binary(array_join({sorted_lines_expr}, '\n')) AS raw_line"))
    )
    records = materialize(
        lines.join(line_mapping, _LINE_KEY, "left_anti").unionByName(merged)
    )
    return records, overflow.join(first_non_utf8, _LINE_KEY, "left_anti").drop(
        "telling"
    )


def _find_multiline_cells(lines: DataFrame) -> DataFrame:
    """Return the start line, end line, ``record`` and cell number of each multiline cell."""
    transitions = lines.filter(f"NOT {stays_inside_quote(_TEXT)}").selectExpr(
        *_LINE_KEY,
        f"{ends_inside_quote(_TEXT)} AS opens",
        f"{ends_inside_quote(_TEXT, starts_inside=True)} AS stays_open",
    )
    by_file = OrderedGroups(["file_id"], ["line_no"])
    since_reset = OrderedGroups(["file_id", "settings"], ["line_no"])
    transitions = by_file.scan(
        by_file.slice(transitions),
        running={"settings": F.expr("int(opens = stays_open)"), "cell_no": F.lit(1)},
        following={"closes_at": F.col("line_no")},
    )
    transitions = since_reset.scan(
        materialize(transitions), running={"flips": F.expr("int(opens)")}
    )
    transitions = by_file.scan(
        materialize(transitions), running={"record": F.expr("1 - flips % 2")}
    )
    cells = transitions.filter("flips % 2 = 1").select(
        *_LINE_KEY, "closes_at", "record", "cell_no"
    )
    return materialize(cells)


def _parts(cells: DataFrame) -> DataFrame:
    """Map lines to their multiline record, skipping records with an unclosed quote.

    ``telling`` flags the lines that are significant for validation.
    """
    closed_records = (
        cells.groupBy("file_id", "record")
        .agg(
            F.expr("min(line_no) AS record_line_no"),
            F.expr("min(cell_no) AS first_cell_no"),
            F.expr("max(closes_at) AS last"),
            F.expr("bool_and(closes_at IS NOT NULL) AS closed"),
        )
        .filter("closed")
    )
    return (
        cells.join(prepare_for_skew_join(closed_records), ["file_id", "record"])
        .withColumnRenamed("line_no", "opens_at")
        .selectExpr("*", "IF(closes_at = last, last, closes_at - 1) AS until")
        .selectExpr(
            "*", f"explode(sequence(opens_at, until, {_MAX_SIGNIFICANT_LINES})) AS run"
        )
        .hint("rebalance")
        .selectExpr(
            "*",
            f"explode(sequence(run, least(run + {_MAX_SIGNIFICANT_LINES - 1}, until))) AS line_no",
        )
        .selectExpr(
            *_LINE_KEY,
            "record_line_no",
            f"""line_no = last OR run = opens_at AND cell_no - first_cell_no < {_MAX_SIGNIFICANT_CELLS}
                AS telling""",
        )
    )
