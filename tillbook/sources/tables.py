"""Read a folder of Parquet tables."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook.schema import DECLARED_TABLES, ORDER_ITEMS
from tillbook.sources import filesystem
from tillbook.sources.buckets import BUCKETED_TABLES, bucket_count, read_bucketed
from tillbook.sources.releases import list_visible_folders, table_path


class Tables:
    """Reads a folder's ``<name>.parquet`` tables, each from the latest release containing it.

    Releases are listed once, so an instance is a snapshot that does not see later releases. Its
    ``folder`` identifies that snapshot and can be passed to other jobs.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._folders = list_visible_folders(spark, folder)
        self.folder = self._folders[0]

    def __contains__(self, name: str) -> bool:
        return any(self._folders_with(name))

    def __getitem__(self, name: str) -> DataFrame:
        """Read a table with its declared schema, or infer the schema if none is declared."""
        return self.read(
            name, DECLARED_TABLES[name].ddl if name in DECLARED_TABLES else None
        )

    def read(self, name: str, ddl: str | None) -> DataFrame:
        folder = self.folder_of(name)
        path = table_path(folder, name)
        if ddl and (num_buckets := self._buckets(name, folder)):
            return read_bucketed(self.spark, path, ddl, num_buckets)
        reader = self.spark.read.schema(ddl) if ddl else self.spark.read
        return reader.parquet(filesystem.literal(path))

    def keys(self, name: str) -> DataFrame:
        """Select the key columns of a declared table."""
        return self[name].selectExpr(*DECLARED_TABLES[name].key)

    def fingerprint(self, *names: str) -> int:
        """Return a hash that changes when any file in the tables is added, removed or rewritten."""
        paths = [
            filesystem.literal(table_path(self.folder_of(name), name)) for name in names
        ]
        files = self.spark.read.load(
            paths, format="binaryFile", recursiveFileLookup=True
        )
        hash_expr = "coalesce(bit_xor(xxhash64(path, length, modificationTime)), 0)"
        return files.selectExpr(hash_expr).first()[0]

    def folder_of(self, name: str) -> str:
        for folder in self._folders_with(name):
            return folder
        raise FileNotFoundError(f"There is no table {name} in {self._folders[-1]}.")

    def _buckets(self, name: str, folder: str) -> int | None:
        """Return the table's bucket count, or None if it should be read without bucketing.

        Bucketing is ignored once the order items are replaced, since a new order may be too large.
        """
        num_buckets = (
            bucket_count(self.spark, folder) if name in BUCKETED_TABLES else None
        )
        return (
            num_buckets
            if num_buckets and folder == self.folder_of(ORDER_ITEMS.name)
            else None
        )

    def _folders_with(self, name: str) -> Iterator[str]:
        for folder in self._folders:
            if filesystem.exists(self.spark, table_path(folder, name)):
                yield folder


def local_table(spark: SparkSession, rows: Iterable[Sequence], ddl: str) -> DataFrame:
    """Create a small metadata DataFrame from local rows, with a size known to the optimizer."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
