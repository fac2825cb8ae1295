"""Skew detection: finding hot keys that need to be split across tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A key with fewer rows is never worth splitting, regardless of its share of the table.
MIN_HOT_ROWS = 5_000
_SAMPLE_FRACTION = 0.01


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def probe(df: DataFrame) -> DataFrame:
    """Sample ``df`` for use with ``has_hot_key``."""
    return df.sample(_SAMPLE_FRACTION, seed=0)


def has_hot_key(sample_df: DataFrame, group_cols: Sequence[str]) -> bool:
    """Estimate from a ``probe`` sample whether any key has more rows than an average partition.

    This only selects between two exact plans. It never limits or changes a result.
    """
    max_count, total_count = (
        sample_df.groupBy(*group_cols)
        .count()
        .agg(F.max("count"), F.sum("count"))
        .first()
    )
    avg_partition_rows = (total_count or 0) / shuffle_partitions(sample_df.sparkSession)
    return (max_count or 0) > max(avg_partition_rows, MIN_HOT_ROWS * _SAMPLE_FRACTION)
