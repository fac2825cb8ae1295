"""List and clean up superseded table versions in a target.

The library only deletes outputs written by the current application. Outputs from earlier runs are
listed with their paths so that a storage administrator can clean them up.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from tillbook.loading.counts import sum_counts_by_table
from tillbook.schema import LOAD_ORDER
from tillbook.sources import filesystem
from tillbook.sources.releases import (
    list_outputs,
    get_owned_release,
    list_published_releases,
)
from tillbook.sources.tables import Tables, local_table
from tillbook.streaming.sink import CHANGES_SUFFIX, find_compacted_releases


def list_superseded_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the outputs in a target that later releases have superseded, without deleting them.

    New jobs never read a listed ``path``. It can be deleted to reclaim its ``bytes`` once all jobs
    that started before it was superseded have finished.
    """
    paths = [
        (output, f"{release_dir}/{output}")
        for release_dir, output in _iter_superseded_outputs(spark, data_dir)
    ]
    rows = [(output, path, filesystem.size(spark, path)) for output, path in paths]
    return local_table(spark, rows, "output string, path string, bytes bigint")


def delete_superseded_outputs(spark: SparkSession, target: str) -> DataFrame:
    """Delete the superseded tables and rejects that this application wrote to ``target``.

    Call this only once they have no active readers. Current and in-progress outputs are retained,
    so an interrupted call is safe to retry. Returns ``rows_freed``, ``bytes_freed`` and
    ``rows_kept`` (counted after the deletion) for each of the nine tables.
    """
    table_names = [table.name for table in LOAD_ORDER]
    deleted_stats = []
    for release_dir, output in list(_iter_superseded_outputs(spark, target)):
        release, name = get_owned_release(release_dir), output.removesuffix(".parquet")
        if release and name in release.tables:
            path = f"{release_dir}/{output}"
            row_count = (
                spark.read.schema("unread int")
                .parquet(filesystem.literal(path))
                .count()
            )
            deleted_stats.append((name, row_count, 0, filesystem.size(spark, path)))
            release.remove_table(name)
    tables = Tables(spark, target)
    retained_stats = [
        (name, 0, tables[name].count(), 0) for name in table_names if name in tables
    ]
    ddl = "table_name string, rows_freed bigint, rows_kept bigint, bytes_freed bigint"
    stats = [row for row in deleted_stats + retained_stats if row[0] in table_names]
    return sum_counts_by_table(local_table(spark, stats, ddl))


def _iter_superseded_outputs(
    spark: SparkSession, target: str
) -> Iterator[tuple[str, str]]:
    """Yield the release directory and name of each superseded output.

    Streaming change outputs are only superseded once they have been compacted.
    """
    releases = list_published_releases(spark, target)
    compacted_releases = find_compacted_releases(releases)
    newer_outputs = set()
    for release_dir in reversed(releases):
        outputs = list_outputs(spark, release_dir)
        for output in sorted(outputs):
            is_change_output = output.endswith(f"{CHANGES_SUFFIX}.parquet")
            if (
                release_dir in compacted_releases
                if is_change_output
                else output in newer_outputs
            ):
                yield release_dir, output
        newer_outputs |= outputs
