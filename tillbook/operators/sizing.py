"""Partition sizing based on row counts, to keep per-task memory bounded."""

from __future__ import annotations

import math
import threading
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# This many narrow rows produce a hash table or sort buffer of tens of megabytes.
ROWS_PER_TASK = 500_000

# Give a hot key several salt buckets per task to smooth out uneven hash distribution.
_SHARES_PER_TASK = 8

# Serialize config overrides, so that no thread saves another's overrides as the user's settings.
_settings_lock = threading.RLock()


@contextmanager
def bounded_tasks(spark: SparkSession, rows: int) -> Iterator[None]:
    """Temporarily size scans and shuffles to one task per ``ROWS_PER_TASK`` of ``rows``.

    Spark sizes tasks by compressed input bytes, which poorly predicts hash table size for narrow
    rows and ignores join fan-out. Unlike ``repartition``, this preserves partial aggregation and
    skew join splitting. Only actions run inside the block are affected.
    """
    if rows <= ROWS_PER_TASK:
        yield
        return
    num_tasks = str(
        max(math.ceil(rows / ROWS_PER_TASK), spark.sparkContext.defaultParallelism)
    )
    overrides = {
        "spark.sql.files.minPartitionNum": num_tasks,
        "spark.sql.shuffle.partitions": num_tasks,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with _settings_lock:
        original_conf = {key: spark.conf.get(key, None) for key in overrides}
        try:
            for key, value in overrides.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in original_conf.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def join_key_counts(
    rows: DataFrame, counts: DataFrame, key: Sequence[str], count_col: str
) -> DataFrame:
    """Inner join ``rows`` to ``counts`` with salting, adding the per-key row count ``count_col``.

    The count sets the number of salt buckets for a hot key. Spark would split the key only once its
    compressed rows reach hundreds of megabytes, and by then they take gigabytes to sort. Only the
    hot keys are broadcast, at most a few per task. ``counts`` should be cheap to read.
    """
    num_salts = F.ceil(F.col(count_col) * _SHARES_PER_TASK / ROWS_PER_TASK)
    hot_keys = counts.select(*key, num_salts.alias("_shares")).filter("_shares > 1")
    salt = F.pmod(F.xxhash64(*rows.columns), F.coalesce("_shares", F.lit(1)))
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    return (
        rows.join(F.broadcast(hot_keys), list(key), "left")
        .withColumn("_share", salt)
        .join(counts.withColumn("_share", all_salts), [*key, "_share"])
        .select(*rows.columns, count_col)
    )
