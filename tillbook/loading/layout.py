"""Bucket the two largest tables on the join key that most jobs use."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.keyed import union_all
from tillbook.operators.skew import MIN_HOT_ROWS
from tillbook.sources.buckets import (
    BUCKET_KEY,
    BUCKETED_TABLES,
    mark_bucketed,
    write_bucketed,
)
from tillbook.sources.releases import new_release
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import Tables

# This many order lines produce a file of roughly 100 MB, small enough to join in a single task.
LINES_PER_BUCKET = 8_000_000


def bucket_order_tables(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Write orders and order lines with matching buckets, and report file size skew.

    Run this after a load or merge, with ``data_dir`` as the target. It shuffles both tables once,
    so later jobs can aggregate lines per order and join them to orders without a shuffle.

    Lines of a hot order (one larger than an average bucket) are range-partitioned into separate
    files. A bucketed scan would read them all in one task, so jobs then fall back to a regular file
    scan and shuffle.
    """
    tables = Tables(spark, data_dir)
    lines = tables["order_items"]
    n_lines = lines.count()
    buckets = buckets or _choose_bucket_count(spark, n_lines)
    is_hot_key = F.col("count") > max(n_lines / buckets, MIN_HOT_ROWS)
    # Safe to broadcast: there are fewer hot keys than buckets.
    hot_keys = F.broadcast(
        materialize(lines.groupBy(BUCKET_KEY).count().filter(is_hot_key))
    )
    regular_lines = lines.join(hot_keys, BUCKET_KEY, "left_anti").repartition(
        buckets, BUCKET_KEY
    )
    skewed_lines = lines.join(hot_keys, BUCKET_KEY, "left_semi").repartitionByRange(
        BUCKET_KEY, "item_id"
    )
    partitioned_tables = {
        "store_orders": tables["store_orders"].repartition(buckets, BUCKET_KEY),
        "order_items": regular_lines.union(skewed_lines),
    }
    with new_release(spark, target) as release:
        for name, df in partitioned_tables.items():
            write_bucketed(df, release.new_table(name), buckets)
        mark_bucketed(spark, release.path, buckets, even=hot_keys.isEmpty())
    return _summarize_file_sizes(Tables(spark, release.path), buckets)


def _choose_bucket_count(spark: SparkSession, n_lines: int) -> int:
    """Choose enough buckets for the target size and default parallelism, up to Spark's limit."""
    desired_buckets = max(
        math.ceil(n_lines / LINES_PER_BUCKET), spark.sparkContext.defaultParallelism
    )
    return min(
        desired_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )


def _summarize_file_sizes(tables: Tables, buckets: int) -> DataFrame:
    return union_all(
        tables[name]
        .groupBy("_metadata.file_path")
        .count()
        .select(
            F.lit(name).alias("table_name"),
            F.lit(buckets).cast("int").alias("buckets"),
            F.expr("count(*) AS filled_files"),
            F.expr("coalesce(sum(count), 0) AS rows"),
            F.expr("coalesce(max(count), 0) AS largest_file_rows"),
        )
        for name in BUCKETED_TABLES
    )
