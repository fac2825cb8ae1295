"""Pre-filter records for foreign key and uniqueness checks using only their key columns.

These checks shuffle entire records, although few records fail them. A record is *suspect* if it
references a missing parent, or if its key is duplicated or already loaded. The checks cannot change
the outcome for any other record, so those records skip the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.schema import Table
from tillbook.sources.scratch import materialize

# Half a million keys produce a broadcast table of a few tens of megabytes.
MAX_SUSPECT_KEYS = 500_000


def split_suspect_records(
    records: DataFrame,
    table: Table,
    rows_of: Callable[[str], DataFrame],
    loaded: DataFrame | None,
) -> tuple[DataFrame, DataFrame]:
    """Split ``records`` into suspect and non-suspect records. The input should be cheap to scan.

    If there are too many suspect keys to broadcast, all records are treated as suspect.
    """
    keys = records.select(*table.key).dropna()
    suspect_key_dfs = [
        keys.groupBy(*table.key).count().filter("count > 1").drop("count")
    ]
    if loaded is not None:
        suspect_key_dfs.append(
            keys.distinct().join(loaded, list(table.key), "left_semi")
        )
    for field in table.references:
        foreign_keys = records.select(field.name).dropna().distinct()
        suspect_key_dfs.append(
            foreign_keys.join(rows_of(field.parent), field.name, "left_anti")
        )
    dfs_with_counts = [
        (keys_df, keys_df.count()) for keys_df in map(materialize, suspect_key_dfs)
    ]
    if sum(count for _, count in dfs_with_counts) > MAX_SUSPECT_KEYS:
        return records, records.limit(0)

    flagged = records.withColumn("suspect", F.lit(False))
    for keys_df in (keys_df for keys_df, count in dfs_with_counts if count):
        lookup_df = F.broadcast(keys_df.withColumn("found", F.lit(True)))
        flagged = flagged.join(lookup_df, keys_df.columns, "left").selectExpr(
            *records.columns, "suspect OR found IS NOT NULL AS suspect"
        )
    return flagged.filter("suspect").drop("suspect"), flagged.filter(
        "NOT suspect"
    ).drop("suspect")
