"""Read a delivery: the CSV files for the nine tables, stored as numbered lines of raw bytes.

Encoding, header and validity are file-level properties, but a single file may make up a third of
the delivery. They are therefore computed with a distributed aggregation and joined back to the
lines, so no task has to hold a whole file.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions import csv_text
from tillbook.functions.cells import null_if_missing
from tillbook.schema import CSV_LINES, LOAD_ORDER, Table
from tillbook.sources import filesystem
from tillbook.sources.csv_folder import BYTE_ORDER_MARK, read_csv_folder
from tillbook.sources.multiline import merge_multiline_records
from tillbook.sources.releases import table_path
from tillbook.sources.scratch import materialize

FILE_KEY = ["table_name", "file_id"]
FILE_EXTENT = [*FILE_KEY, "header_line_no", "last_line_no"]
FILE_ORDER = ["file_id", "line_no"]

# Metadata for this many files makes a broadcast table of a few tens of megabytes.
MAX_BROADCAST_FILES = 200_000

# Above that limit, the join is salted: one salt per run of lines, up to _NUM_SALTS salts per file.
_LINES_PER_RUN = 1_000
_NUM_SALTS = 65_536


@dataclass(frozen=True)
class CsvFolder:
    """A folder of CSV files. ``multiline`` allows quoted line breaks but costs extra passes."""

    path: str
    multiline: bool = False


# A folder of CSV files, a folder containing a csv_lines table, or a csv_lines DataFrame.
Source = str | CsvFolder | DataFrame


@dataclass(frozen=True)
class Delivery:
    """The raw lines and file metadata of a CSV delivery.

    ``lines`` has the ``csv_lines`` schema, and ``files`` is ``describe_files(lines)``. ``n_files``
    is an upper bound on the file count. ``overflow`` holds the excess lines of oversized quoted
    cells.
    """

    lines: DataFrame
    files: DataFrame
    n_files: int
    overflow: DataFrame | None = None

    def of_table(self, table: Table) -> Delivery:
        predicate = F.col("table_name") == table.name
        return replace(
            self, lines=self.lines.filter(predicate), files=self.files.filter(predicate)
        )

    def of_files(self, condition: str) -> Delivery:
        return replace(self, files=self.files.filter(condition))

    def unbroken(self) -> Delivery:
        return self.of_files("status = 'ok'")

    def join_files(self, lines: DataFrame, metadata: DataFrame) -> DataFrame:
        """Join rows that have a ``line_no`` to ``metadata``, which has one small row per file.

        ``metadata`` must include the ``FILE_EXTENT`` columns. Only rows after the header are kept.
        The join is broadcast or salted to avoid skew on large files, regardless of session config.
        """
        if self.n_files <= MAX_BROADCAST_FILES:
            return lines.join(F.broadcast(metadata), FILE_KEY).filter(
                "line_no > header_line_no"
            )
        first_run, last_run = (
            f"({bound}_line_no DIV {_LINES_PER_RUN})" for bound in ("header", "last")
        )
        runs = (
            f"sequence({first_run}, least({last_run}, {first_run} + {_NUM_SALTS - 1}))"
        )
        metadata = metadata.selectExpr(
            "*", f"explode(transform({runs}, n -> pmod(n, {_NUM_SALTS}))) AS salt"
        )
        lines = lines.selectExpr(
            "*", f"pmod(line_no DIV {_LINES_PER_RUN}, {_NUM_SALTS}) AS salt"
        )
        joined = lines.join(metadata.hint("shuffle_hash"), [*FILE_KEY, "salt"])
        return joined.filter("line_no > header_line_no").drop("salt")

    def records(self) -> DataFrame:
        """Return one row per record, meaning any non-empty line after its file's header.

        ``line`` is the decoded text, and ``cells`` holds its values in the file's column order.
        ``status`` and ``positions`` come from the file metadata.
        """
        metadata = self.files.selectExpr(
            *FILE_EXTENT,
            "encoding",
            "status",
            "positions",
            "size(header) AS header_width",
        )
        return (
            self.join_files(self.lines.filter("length(raw_line) > 0"), metadata)
            .selectExpr(
                *FILE_KEY,
                "line_no",
                "status",
                "positions",
                "header_width",
                "IF(encoding = 'utf-8', string(raw_line), decode(raw_line, 'ISO-8859-1')) AS line",
            )
            .selectExpr("*", f"{csv_text.split_cells('line')} AS cells")
        )


def cell_at(position: str) -> str:
    """Return a SQL expression for the cell text at ``position``, which is null if missing."""
    return null_if_missing(f"get(cells, {position})")


def open_delivery(
    spark: SparkSession, source: Source, tables: Sequence[Table] | None = None
) -> Delivery:
    """Profile the source files for ``tables``, or by default all files, even unrecognized ones."""
    (lines, paths), overflow = _read_lines(spark, source), None
    if isinstance(source, CsvFolder) and source.multiline:
        lines, overflow = merge_multiline_records(lines)
    if tables is not None:
        lines = lines.filter(F.col("table_name").isin([table.name for table in tables]))
    files = describe_files(lines)
    files = materialize(files if paths is None else files.join(paths, "file_id"))
    return Delivery(lines, files, files.count(), overflow)


def _read_lines(
    spark: SparkSession, source: Source
) -> tuple[DataFrame, DataFrame | None]:
    """Return the lines of a source and, for a CSV folder, a ``file_id``-to-path lookup."""
    if isinstance(source, DataFrame):
        return source, None
    if isinstance(source, CsvFolder):
        return read_csv_folder(spark, source.path)
    lines_path = table_path(source, CSV_LINES.name)
    if filesystem.exists(spark, lines_path):
        return (
            spark.read.schema(CSV_LINES.ddl).parquet(filesystem.literal(lines_path)),
            None,
        )
    return read_csv_folder(spark, source)


def describe_files(lines: DataFrame) -> DataFrame:
    """Compute one row of metadata per file in a single pass over the lines.

    ``status`` is "stray" (unknown table), "bad_header", "bad_record" or "ok". ``header`` lists the
    column names and is null if the header is missing or malformed. ``positions`` holds each
    declared column's index in the file, in schema order, or null if the file lacks the column.
    """
    when_clauses = " ".join(
        f"WHEN '{table.name}' THEN array({', '.join(map(repr, table.columns))})"
        for table in LOAD_ORDER
    )
    return (
        _compute_file_stats(lines)
        .selectExpr(
            "*",
            f"CASE table_name {when_clauses} END AS declared",
            f"""CASE WHEN NOT utf8 THEN decode(opening.raw_line, 'ISO-8859-1')
                     WHEN opening.line_no = first_line_no
                          AND startswith(opening.raw_line, {BYTE_ORDER_MARK})
                         THEN string(substring(opening.raw_line, 4))
                     ELSE string(opening.raw_line) END AS heading""",
        )
        .selectExpr(
            "*",
            f"""IF({csv_text.is_well_formed("heading")}, {csv_text.split_cells("heading")}, NULL)
                AS header""",
        )
        .selectExpr(
            *FILE_KEY,
            "IF(utf8, 'utf-8', 'latin-1') AS encoding",
            """CASE WHEN declared IS NULL THEN 'stray'
                    WHEN header IS NULL OR size(array_intersect(header, declared)) < size(header)
                        THEN 'bad_header'
                    WHEN widest > size(header) THEN 'bad_record'
                    ELSE 'ok' END AS status""",
            "greatest(filled_lines - 1, 0) AS records",
            "array_size(array_except(header, declared)) AS unknown_columns",
            "array_size(array_except(declared, header)) AS absent_columns",
            "opening.line_no AS header_line_no",
            "last_line_no",
            "header",
            "transform(declared, name -> int(nullif(array_position(header, name), 0)) - 1)"
            " AS positions",
        )
    )


def _compute_file_stats(lines: DataFrame) -> DataFrame:
    """Compute each file's UTF-8 validity, first non-empty line, line count and maximum cell count.

    A BOM-only line counts as empty only if it is the first line of a UTF-8 file. That is unknown
    until all lines have been scanned, so the first aggregation groups such lines separately.
    """
    partial_stats = (
        lines.selectExpr(
            "*",
            "string(raw_line) AS text",
            f"IF(raw_line = {BYTE_ORDER_MARK}, line_no, NULL) AS bare_mark_line_no",
        )
        .groupBy("file_id", "table_name", "bare_mark_line_no")
        .agg(
            F.expr("bool_and(is_valid_utf8(text)) AS utf8"),
            F.expr("min(line_no) AS first_line_no"),
            F.expr("max(line_no) AS last_line_no"),
            F.expr("count_if(text != '') AS filled_lines"),
            F.expr(
                "min(struct(line_no, raw_line)) FILTER (WHERE text != '') AS opening"
            ),
            F.expr(f"max({csv_text.count_cells('text')}) AS widest"),
        )
    )
    file_window = Window.partitionBy(*FILE_KEY)
    bom_filter = "FILTER (WHERE NOT (utf8 AND bare_mark_line_no <=> first_line_no))"
    return (
        partial_stats.withColumns(
            {
                "utf8": F.bool_and("utf8").over(file_window),
                "first_line_no": F.min("first_line_no").over(file_window),
            }
        )
        .groupBy(*FILE_KEY, "utf8", "first_line_no")
        .agg(
            F.expr(f"sum(filled_lines) {bom_filter} AS filled_lines"),
            F.expr(f"min(opening) {bom_filter} AS opening"),
            F.expr("max(widest) AS widest"),
            F.expr("max(last_line_no) AS last_line_no"),
        )
    )
