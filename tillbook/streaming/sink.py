"""Streaming sink that publishes Parquet tables exactly once per micro-batch.

Batch n writes release n. If Spark replays a batch after a restart, its release is either already
published and left unchanged, or was never visible and is rewritten.

Parquet files are immutable, and rewriting a large table for every small batch would be too
expensive. Each batch therefore appends only its changed rows, which are merged on read. To limit
read amplification, every 16th batch compacts the last 16 batches into its release, every 256th the
last 256, and so on. Over a million batches, a row is written five times.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators import sizing
from tillbook.sources import filesystem
from tillbook.sources.releases import (
    Release,
    list_published_releases,
    release_number,
    table_path,
)
from tillbook.sources.scratch import scratch_path, temporaries
from tillbook.sources.tables import local_table
from tillbook.streaming.source import Streams

BATCHES_PER_FOLD = 16
CHANGES_SUFFIX = "_changes"

_CHECKPOINT = "_checkpoint"

MergeFunction = Callable[[DataFrame], DataFrame]


def keep_all(rows: DataFrame) -> DataFrame:
    return rows


def sum_by_key(*key: str) -> MergeFunction:
    """Return a merge function for running totals that sums all non-key columns per key."""

    def aggregate(rows: DataFrame) -> DataFrame:
        totals = [F.sum(name).alias(name) for name in rows.columns if name not in key]
        return rows.groupBy(*key).agg(*totals)

    return aggregate


def without_retracted(rows: DataFrame) -> DataFrame:
    """Merge inserts (``sign`` 1) with retractions (``sign`` -1), dropping rows that cancel out."""
    return sum_by_key(*rows.drop("sign").columns)(rows).filter("sign != 0")


@dataclass(frozen=True)
class LiveTable:
    """A table maintained by a stream. ``fold`` merges its existing rows with new changes."""

    name: str
    ddl: str
    fold: MergeFunction = keep_all

    def read(self, spark: SparkSession, target: str) -> DataFrame:
        """Read the table as of the last batch published in ``target``, even if the stream is active."""
        return self.as_of(spark, list_published_releases(spark, target))

    def as_of(self, spark: SparkSession, releases: Sequence[str]) -> DataFrame:
        parts = self.parts(spark, releases)
        rows = self.read_parts(spark, parts)
        return self.fold(rows).select(rows.columns) if len(parts) > 1 else rows

    def parts(self, spark: SparkSession, releases: Sequence[str]) -> list[str]:
        """Return the snapshot and change paths that cover ``releases`` (given oldest first)."""
        compacted = find_compacted_releases(releases)
        change_paths = []
        for folder in reversed(
            [release for release in releases if release not in compacted]
        ):
            if filesystem.exists(spark, table_path(folder, self.name)):
                return [table_path(folder, self.name), *change_paths]
            change_paths.append(table_path(folder, self.name + CHANGES_SUFFIX))
        return change_paths

    def read_parts(self, spark: SparkSession, parts: Sequence[str]) -> DataFrame:
        if not parts:
            return local_table(spark, [], self.ddl)
        return spark.read.schema(self.ddl).parquet(*map(filesystem.literal, parts))


@dataclass(frozen=True)
class LiveView:
    """A view computed on read by applying ``derive`` to ``tables``, all as of the same batch."""

    name: str
    tables: Sequence[LiveTable]
    derive: Callable[..., DataFrame]

    def read(self, spark: SparkSession, target: str) -> DataFrame:
        releases = list_published_releases(spark, target)
        return self.derive(*(table.as_of(spark, releases) for table in self.tables))


class BatchOutput:
    """The output of one micro-batch. Each of a stream's tables must be written once per batch."""

    def __init__(
        self, release: Release, previous_releases: Sequence[str], scratch_dir: str
    ):
        self.is_first = not previous_releases
        self._scratch = scratch_dir
        self._spark = release.spark
        self._release = release
        self._earlier = previous_releases

    def stage(self, name: str, rows: DataFrame) -> DataFrame:
        """Materialize rows for the duration of the batch, so stateful operators run only once.

        The rows are read back in the caller's session, which unlike a streaming session can split
        skewed join keys. A stream's task count is fixed, so file size is capped to let more tasks
        read in parallel.
        """
        path = table_path(self._scratch, name)
        rows.write.option("maxRecordsPerFile", sizing.ROWS_PER_TASK).parquet(path)
        return self._spark.read.schema(rows.schema).parquet(filesystem.literal(path))

    def history(self, table: LiveTable) -> DataFrame:
        """Return the unmerged rows written by previous batches."""
        return table.read_parts(self._spark, self._parts(table, since=0))

    def add(self, table: LiveTable, changes: DataFrame) -> None:
        """Append pre-merged changes to a large table. Cost scales with the number of changes."""
        since = _first_batch_in_release(self._release.number)
        parts = self._parts(table, since)
        if parts:
            changes = table.fold(
                table.read_parts(self._spark, parts).unionByName(changes)
            )
        is_snapshot = not since or any(
            part.endswith(table_path("", table.name)) for part in parts
        )
        self._release.write(
            table.name if is_snapshot else table.name + CHANGES_SUFFIX, changes
        )

    def merge(self, table: LiveTable, changes: DataFrame) -> DataFrame:
        """Write and return a full snapshot of the table with the pre-merged changes applied."""
        if self.is_first:
            return self.replace(table, changes)
        return self.replace(table, table.fold(self.history(table).unionByName(changes)))

    def replace(self, table: LiveTable, rows: DataFrame) -> DataFrame:
        return self._release.write(table.name, rows)

    def _parts(self, table: LiveTable, since: int) -> list[str]:
        releases = [
            folder for folder in self._earlier if release_number(folder) >= since
        ]
        return table.parts(self._spark, releases)


def run_stream(
    streams: Streams,
    stream: DataFrame,
    write_batch: Callable[[DataFrame, BatchOutput], object],
    result_table: LiveTable | LiveView,
    target: str | None,
    output_mode: str = "append",
) -> DataFrame:
    """Pass each micro-batch of ``stream`` to ``write_batch`` and publish its output.

    Returns ``result_table`` as of the last batch. ``target`` defaults to a scratch directory.
    """
    spark = streams.spark
    trigger_config = streams.pace
    target = target or scratch_path(spark)
    _claim_target(streams, result_table.name, target)
    run_releases: list[Release] = []

    def publish_batch(rows: DataFrame, batch_id: int) -> None:
        previous_releases = list_published_releases(spark, target)
        if previous_releases and release_number(previous_releases[-1]) == batch_id:
            # Spark commits the batch's state only when the rows are consumed.
            rows.write.format("noop").mode("append").save()
            return
        release = Release(spark, target, batch_id)
        with temporaries(spark) as scratch_dir:
            write_batch(rows, BatchOutput(release, previous_releases, scratch_dir))
        release.publish()
        run_releases.append(release)
        _remove_superseded(run_releases)

    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    query = (
        stream.writeStream.queryName(result_table.name)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{target}/{_CHECKPOINT}")
        .trigger(**trigger)
        .foreachBatch(publish_batch)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return result_table.read(spark, target)


def find_compacted_releases(releases: Sequence[str]) -> set[str]:
    """Return the releases compacted into a later one. ``releases`` must be ordered oldest first."""
    uncompacted = (
        set(_iter_uncompacted_releases(release_number(releases[-1])))
        if releases
        else set()
    )
    return {folder for folder in releases if release_number(folder) not in uncompacted}


def _claim_target(streams: Streams, query_name: str, target: str) -> None:
    """Write this stream's ownership marker to ``target``, or validate the existing marker.

    Spark tracks source files by path. If a merge or load has replaced a source table, all its rows
    would look new and be double-counted.
    """
    spark = streams.spark
    if list_published_releases(spark, target) and not filesystem.glob(
        spark, target, _CHECKPOINT
    ):
        raise FileExistsError(
            f"{target} has releases but no checkpoint to resume from."
        )
    fingerprint = hashlib.sha256(
        "\n".join([query_name, *streams.followed]).encode()
    ).hexdigest()
    markers = filesystem.glob(spark, target, "_STREAM-*")
    if not markers:
        filesystem.touch(spark, f"{target}/_STREAM-{fingerprint}")
    elif not markers[0].endswith(fingerprint):
        raise FileExistsError(
            f"{target} belongs to another job, or to tables since replaced. Use a new target."
        )


def _first_batch_in_release(release_id: int) -> int:
    """Return the earliest batch whose changes are compacted into release ``release_id``."""
    batch_count = 1
    while (release_id + 1) % (batch_count * BATCHES_PER_FOLD) == 0:
        batch_count *= BATCHES_PER_FOLD
    return release_id + 1 - batch_count


def _iter_uncompacted_releases(release_id: int) -> Iterator[int]:
    """Yield the uncompacted release numbers up to ``release_id``, which cover each batch once."""
    while release_id >= 0:
        yield release_id
        release_id = _first_batch_in_release(release_id) - 1


def _remove_superseded(run_releases: list[Release]) -> None:
    """Delete this run's compacted releases after a grace period for in-flight readers."""
    retention_cutoff = run_releases[-1].number - BATCHES_PER_FOLD
    uncompacted = set(_iter_uncompacted_releases(retention_cutoff))
    for release in [
        candidate for candidate in run_releases if candidate.number < retention_cutoff
    ]:
        if release.number not in uncompacted:
            run_releases.remove(release)
            release.remove()
