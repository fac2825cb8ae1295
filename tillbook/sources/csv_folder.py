"""Read a folder of CSV files as numbered lines of raw bytes.

A file's target table is inferred from its name (``stocks.csv``), falling back to the name of its
parent folder (``stocks/monday.csv``). File IDs are assigned in path order.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from pathlib import PurePosixPath
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.schema import CSV_LINES, LOAD_ORDER, TABLE_ALIASES
from tillbook.sources import filesystem
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import local_table

BYTE_ORDER_MARK = "X'EFBBBF'"

# Reader options that recursively select the CSV files under a folder.
CSV_FILES = {"pathGlobFilter": "*.csv", "recursiveFileLookup": True}

_TABLE_NAME_LOOKUP = {table.name: table.name for table in LOAD_ORDER} | TABLE_ALIASES

# Spark reports the URI scheme of the same file as both "file:/" and "file:///".
_SCHEME = "^[^/]*/+"


def read_csv_folder(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Return the lines of all CSV files under ``folder`` and a ``file_id``-to-path lookup."""
    if not filesystem.exists(spark, folder):
        raise FileNotFoundError(f"There is no folder {folder}.")
    return _assign_line_numbers(_read_text(spark, [folder]), {})


def read_csv_files(
    spark: SparkSession, file_ids: Mapping[str, int]
) -> tuple[DataFrame, DataFrame]:
    """Read specific files like ``read_csv_folder``, given a mapping of full paths to file IDs."""
    return _assign_line_numbers(_read_text(spark, file_ids), file_ids)


def _read_text(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    escaped_paths = list(map(filesystem.literal, paths))
    return spark.read.text(escaped_paths, lineSep="\n", **CSV_FILES)


def _assign_line_numbers(
    text_df: DataFrame, file_ids: Mapping[str, int]
) -> tuple[DataFrame, DataFrame]:
    """Number the lines of each file without shuffling or sorting them.

    A large file is split across tasks. Each task numbers the lines in its own block, and the
    per-block line counts then determine the offsets.
    """
    files = _files(text_df, file_ids)
    staged_lines = materialize(
        text_df.selectExpr(
            f"regexp_replace(_metadata.file_path, '{_SCHEME}', '') AS location",
            "_metadata.file_size AS file_size",
            "_metadata.file_block_start AS block",
            "monotonically_increasing_id() AS sequence",
            "octet_length(value) + 1 AS bytes",
            "CAST(value AS binary) AS content",
        )
        .join(files.drop("path"), "location")
        .drop("location"),
        dense=True,
    )
    block_offsets = materialize(_compute_block_offsets(staged_lines))
    line_expr = (
        "substring(content, 1, length(content) - IF(endswith(content, X'0D'), 1, 0))"
    )
    lines = staged_lines.join(block_offsets, ["file_id", "block"]).selectExpr(
        "file_id",
        "table_name",
        "sequence + offset AS line_no",
        f"IF(marked AND sequence + offset = 1, {BYTE_ORDER_MARK} || {line_expr}, {line_expr}) AS raw_line",
    )
    empty_files = files.join(block_offsets, "file_id", "left_anti").selectExpr(
        "file_id", "table_name", "1L AS line_no", "X'' AS raw_line"
    )
    return lines.unionByName(empty_files).select(CSV_LINES.columns), files.select(
        "file_id", "path"
    )


def _files(text_df: DataFrame, file_ids: Mapping[str, int]) -> DataFrame:
    """Return one row per input file. If ``file_ids`` is empty, assign IDs in path order."""
    ids_by_location = {
        re.sub(_SCHEME, "", path): file_id for path, file_id in file_ids.items()
    }
    rows = []
    for index, uri in enumerate(sorted(text_df.inputFiles(), key=unquote), start=1):
        path, location = unquote(uri), re.sub(_SCHEME, "", uri)
        rows.append(
            (
                ids_by_location[unquote(location)] if ids_by_location else index,
                _infer_table_name(path),
                path,
                location,
            )
        )
    ddl = "file_id bigint, table_name string, path string, location string"
    return local_table(text_df.sparkSession, rows, ddl)


def _infer_table_name(path: str) -> str:
    file = PurePosixPath(path)
    return (
        _TABLE_NAME_LOOKUP.get(file.stem)
        or _TABLE_NAME_LOOKUP.get(file.parent.name)
        or file.stem
    )


def _compute_block_offsets(staged_lines: DataFrame) -> DataFrame:
    """Compute the offset that converts ``sequence`` to a line number for each file block.

    The text reader strips the byte order mark (BOM), even from files that are not valid UTF-8.
    ``marked`` detects a stripped BOM by comparing the file size with the total bytes read.
    """
    file_window = Window.partitionBy("file_id")
    lines_before = F.sum("lines").over(file_window.orderBy("block")) - F.col("lines")
    return (
        staged_lines.groupBy("file_id", "file_size", "block")
        .agg(
            F.min("sequence").alias("first"),
            F.count("*").alias("lines"),
            F.sum("bytes").alias("bytes"),
        )
        .select(
            "file_id",
            "block",
            (lines_before + 1 - F.col("first")).alias("offset"),
            (F.col("file_size") > F.sum("bytes").over(file_window)).alias("marked"),
        )
    )
