"""Store orders and order items bucketed by ``order_id``, so that they join without a shuffle.

Spark reads bucketing metadata from the catalog, but a data folder must be self-describing. The
bucket count is therefore encoded in a marker file name, and a table is registered in the catalog
only while it is being written or opened. Other readers see plain Parquet files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillbook.schema import ORDER_ITEMS, STORE_ORDERS
from tillbook.sources import filesystem

BUCKETED_TABLES = (STORE_ORDERS.name, ORDER_ITEMS.name)
BUCKET_KEY = "order_id"

_MARKER = "_BUCKETS-"
_UNEVEN_MARKER = "_UNEVEN_BUCKETS-"

# Spark treats a table location as a glob pattern unless this option is disabled. The location must
# also be fully qualified, or it is resolved relative to the warehouse directory.
_GLOB_OPTION = "__globPaths__"


def write_bucketed(df: DataFrame, path: str, num_buckets: int) -> None:
    """Write a new bucketed table, with one sorted file per bucket per partition of ``df``."""
    spark = df.sparkSession
    with _temp_catalog_entry(spark) as table_name:
        (
            df.write.bucketBy(num_buckets, BUCKET_KEY)
            .sortBy(BUCKET_KEY)
            .option(_GLOB_OPTION, False)
            .saveAsTable(
                table_name, format="parquet", path=filesystem.qualify_path(spark, path)
            )
        )


def read_bucketed(
    spark: SparkSession, path: str, ddl: str, num_buckets: int
) -> DataFrame:
    with _temp_catalog_entry(spark) as table_name:
        spark.sql(
            f"""CREATE TABLE {table_name} ({ddl}) USING parquet OPTIONS ({_GLOB_OPTION} false)
                CLUSTERED BY ({BUCKET_KEY}) SORTED BY ({BUCKET_KEY}) INTO {num_buckets} BUCKETS
                LOCATION :path""",
            {"path": filesystem.qualify_path(spark, path)},
        )
        return spark.table(table_name)


def mark_bucketed(
    spark: SparkSession, folder: str, num_buckets: int, even: bool
) -> None:
    filesystem.touch(
        spark, f"{folder}/{_MARKER if even else _UNEVEN_MARKER}{num_buckets}"
    )


def bucket_count(spark: SparkSession, folder: str) -> int | None:
    """Return the bucket count of the tables in ``folder``, or None if unbucketed or skewed."""
    markers = filesystem.glob(spark, folder, f"{_MARKER}*")
    return int(markers[0].rpartition("-")[2]) if markers else None


@contextmanager
def _temp_catalog_entry(spark: SparkSession) -> Iterator[str]:
    """Yield a unique external table name and drop the table on exit, leaving its files in place."""
    table_name = f"tillbook_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
