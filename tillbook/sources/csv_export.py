"""Round-trip CSV export that preserves whitespace and distinguishes nulls from empty strings."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillbook.sources.filesystem import literal

_DIALECT = {"header": True, "encoding": "UTF-8", "escape": '"', "lineSep": "\n"}


def write_csv(rows: DataFrame, path: str) -> None:
    """Write a new folder of CSV part files, each with a header. File names sort in row order."""
    rows.write.options(
        **_DIALECT, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    ).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV files written by ``write_csv``.

    Spark reads both empty cells and cells equal to ``nullValue`` as null. Setting ``nullValue`` to
    a random sentinel that matches no cell preserves quoted empty strings.
    """
    return (
        spark.read.schema(schema)
        .options(
            **_DIALECT, multiLine=True, mode="FAILFAST", nullValue=uuid.uuid4().hex
        )
        .csv(literal(path))
    )
