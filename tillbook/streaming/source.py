"""Streaming sources for declared tables and incoming CSV files."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tillbook.schema import DECLARED_TABLES
from tillbook.session import child_session, is_local
from tillbook.sources import filesystem
from tillbook.sources.csv_folder import CSV_FILES
from tillbook.sources.releases import table_path
from tillbook.sources.tables import Tables

# State grows with the number of keys, so keep it on disk and checkpoint only its changelog.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_BINARY_FILE_DDL = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and rate limit settings for a file stream.

    By default, the stream processes all available files in one batch and stops. ``files_per_batch``
    splits a backlog into several batches. An ``interval`` such as "30 seconds" keeps it running.
    """

    files_per_batch: int | None = None
    interval: str | None = None


class Streams:
    """Reads a folder's declared tables as streams, in a session configured for large state.

    ``followed`` lists the source paths of the streams opened so far.
    """

    def __init__(self, spark: SparkSession, data_dir: str, pace: TriggerConfig):
        defaults = dict(_STATE_SETTINGS)
        if is_local(spark):
            # Each shuffle partition has its own state store, and partitions are never coalesced.
            defaults["spark.sql.shuffle.partitions"] = str(
                spark.sparkContext.defaultParallelism
            )
        self.spark = spark
        self.pace = pace
        self.followed: list[str] = []
        self._session = child_session(spark, defaults)
        self._tables = Tables(spark, data_dir)

    def __getitem__(self, name: str) -> DataFrame:
        folder = self._tables.folder_of(name)
        reader = self._follow(table_path(folder, name), DECLARED_TABLES[name].ddl)
        # Using a glob allows the path to be either a single file or a directory.
        return reader.parquet(table_path(filesystem.literal(folder), f"{{{name}}}"))

    def csv_files(self, inbox: str) -> DataFrame:
        """Stream CSV file metadata: ``path``, ``file_id`` (path hash) and ``written`` (mtime).

        The contents are left to a batch reader, which can split a large file across many tasks.
        """
        reader = self._follow(inbox, _BINARY_FILE_DDL)
        files = reader.load(filesystem.literal(inbox), "binaryFile", **CSV_FILES)
        return files.selectExpr(
            "xxhash64(path) AS file_id", "path", "modificationTime AS written"
        )

    def _follow(self, path: str, ddl: str) -> DataStreamReader:
        if not filesystem.exists(self.spark, path):
            raise FileNotFoundError(f"There is no folder {path}.")
        self.followed.append(filesystem.qualify_path(self.spark, path))
        reader = self._session.readStream.schema(ddl)
        if self.pace.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.pace.files_per_batch)
        # By default, Spark ignores files more than a week older than the newest one.
        return reader.option("maxFileAge", "36500d")


def deduplicate_changes(feed: DataFrame) -> DataFrame:
    """Deduplicate a stream by ``change_id``, regardless of how late duplicates arrive.

    Streaming deduplication has no map-side step. Each Arrow batch is therefore deduplicated before
    the shuffle, so a change resent a million times does not overload a single task.
    """

    def deduplicate_batches(batches):
        for batch in batches:
            _, first_indices = np.unique(
                batch["change_id"].to_numpy(), return_index=True
            )
            yield batch.take(first_indices)

    return feed.mapInArrow(deduplicate_batches, feed.schema).dropDuplicates(
        ["change_id"]
    )
