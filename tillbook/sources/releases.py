"""Atomically replace a job's output using versioned releases.

A job writes its tables to a new folder, ``<target>/release-<number>-<suffix>``, and adds a marker
file once all are complete. Readers load each table from the latest published release containing it.
An interrupted run therefore leaves the previous tables visible, and a job can read the tables it is
replacing.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.concurrent import JobPool
from tillbook.sources import filesystem
from tillbook.sources.scratch import scratch_path

_MARKER = "_PUBLISHED"
_RELEASE = re.compile(
    r"(?P<target>.+)/(?P<name>release-(?P<number>\d{10})-[0-9a-f]+)/?"
)

# Releases published by this application, keyed by folder name.
_own: dict[str, Release] = {}


class ConcurrentWriteError(RuntimeError):
    """Another job replaced a table while this one was writing it."""


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def list_published_releases(spark: SparkSession, target: str) -> list[str]:
    """Return the folders of the published releases in ``target``, oldest first."""
    markers = filesystem.glob(spark, target, f"release-*/{_MARKER}")
    return [marker.removesuffix(f"/{_MARKER}") for marker in markers]


def release_number(folder: str) -> int:
    return int(_RELEASE.fullmatch(folder)["number"])


def list_visible_folders(spark: SparkSession, folder: str) -> list[str]:
    """Return a target's table search path: its releases, newest first, then the target itself.

    Passing a release folder returns the search path as of that release.
    """
    match = _RELEASE.fullmatch(folder)
    if not match:
        return [*reversed(list_published_releases(spark, folder)), folder]
    *releases, target = list_visible_folders(spark, match["target"])
    prior_releases = [
        path for path in releases if _RELEASE.fullmatch(path)["name"] < match["name"]
    ]
    return [folder, *prior_releases, target]


class Release:
    """A release that is being written."""

    def __init__(self, spark: SparkSession, target: str, number: int):
        self.spark = spark
        self.number = number
        self._folder = filesystem.ManagedFolder(spark, target, f"release-{number:010d}")
        self.path = self._folder.path
        self.tables: set[str] = set()

    def new_table(self, name: str) -> str:
        """Register a table in this release and return its output path."""
        self.tables.add(name)
        return table_path(self.path, name)

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a table and return a DataFrame backed by the written files."""
        path = self.new_table(name)
        df.write.partitionBy(*partition_by).parquet(path)
        written_df = self.spark.read.schema(df.schema).parquet(filesystem.literal(path))
        return written_df.select(df.columns) if partition_by else written_df

    def write_all(
        self,
        tables: Mapping[str, DataFrame],
        partition_by: Mapping[str, Sequence[str]] | None = None,
    ) -> dict[str, DataFrame]:
        """Write multiple tables concurrently."""

        def write_table(name: str) -> DataFrame:
            return self.write(name, tables[name], (partition_by or {}).get(name, ()))

        with JobPool(self.spark) as pool:
            return dict(zip(tables, pool.map(write_table, tables)))

    def publish(self) -> None:
        filesystem.touch(self.spark, f"{self.path}/{_MARKER}")

    def remove(self) -> None:
        self._folder.remove()

    def remove_table(self, name: str) -> None:
        if name not in self.tables:
            raise KeyError(f"This release has written no table {name}.")
        self._folder.remove_child(f"{name}.parquet")
        self.tables.remove(name)


def get_owned_release(folder: str) -> Release | None:
    """Return the release in ``folder`` if this application published it, otherwise None."""
    return _own.get(_RELEASE.fullmatch(folder)["name"])


def list_outputs(spark: SparkSession, folder: str) -> set[str]:
    """Return the names of a release's tables and exports, including extensions."""
    return {path.rpartition("/")[2] for path in filesystem.glob(spark, folder, "[^_]*")}


@contextmanager
def new_release(spark: SparkSession, target: str | None) -> Iterator[Release]:
    """Yield the next release of ``target``, publishing it on success and deleting it on error.

    Without a target, the release is written to scratch space, which is useful for dry runs. Jobs
    may write different tables of a target concurrently. If two write the same table, the one that
    finishes last fails.
    """
    target = target or scratch_path(spark)
    prior_releases = list_published_releases(spark, target)
    release = Release(
        spark, target, release_number(prior_releases[-1]) + 1 if prior_releases else 1
    )
    try:
        yield release
        _check_write_conflicts(
            release, set(list_published_releases(spark, target)) - set(prior_releases)
        )
    except BaseException:
        release.remove()
        raise
    release.publish()
    _own[_RELEASE.fullmatch(release.path)["name"]] = release


def _check_write_conflicts(release: Release, concurrent_releases: set[str]) -> None:
    for folder in concurrent_releases:
        if conflicts := list_outputs(release.spark, folder) & list_outputs(
            release.spark, release.path
        ):
            raise ConcurrentWriteError(
                f"{folder} has replaced {sorted(conflicts)}; run again."
            )
