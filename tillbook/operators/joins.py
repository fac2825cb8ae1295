"""Helpers for skewed joins and selective key lookups in large tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Two million 64-bit keys produce a broadcast table of tens of megabytes.
MAX_BROADCAST_KEYS = 2_000_000


def prepare_for_skew_join(agg_df: DataFrame) -> DataFrame:
    """Rebalance an aggregate before joining it to a DataFrame that may have a hot key.

    Adaptive query execution splits a skewed join partition only if both sides come directly from a
    shuffle, and an aggregate on the join key does not. Rebalancing adds that shuffle, and lets
    Spark measure the aggregate and broadcast it if it is small.
    """
    return agg_df.hint("rebalance")


class ChangedKeys:
    """The numeric ``key`` values of a change set, used to look up matching rows in a large table.

    The key range is pushed down for file skipping. The keys are also counted and, if within the
    limit, broadcast to avoid shuffling the table. ``changes`` should be cheap to read.
    """

    def __init__(self, changes: DataFrame, key: str):
        min_key, max_key, count = changes.selectExpr(
            f"min({key})", f"max({key})", f"count({key})"
        ).first()
        self._key = key
        self._in_range = F.expr(
            f"{key} BETWEEN {min_key} AND {max_key}" if count else "false"
        )
        self._values = changes.selectExpr(key)
        if count > MAX_BROADCAST_KEYS:
            self._values = self._values.distinct()
            count = self._values.count()
        self._few = count <= MAX_BROADCAST_KEYS

    def rows_of(self, table: DataFrame) -> DataFrame:
        """Return exactly the rows of ``table`` that match a changed key."""
        keys = (
            F.broadcast(self._values)
            if self._few
            else prepare_for_skew_join(self._values)
        )
        return table.filter(self._in_range).join(keys, self._key, "left_semi")

    def split(self, table: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``table`` into possible matches and definite non-matches without a shuffle.

        The table's key must not be null.
        """
        if not self._few:
            return table.filter(self._in_range), table.filter(~self._in_range)
        return self.rows_of(table), table.join(
            F.broadcast(self._values), self._key, "left_anti"
        )
