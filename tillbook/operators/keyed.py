"""Per-key ranking, deduplication and upserts."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.operators.joins import ChangedKeys
from tillbook.operators.skew import shuffle_partitions
from tillbook.schema import Table

# Changes are ordered by event time. On a tie, the higher id takes precedence.
CHANGE_ORDER = ("changed_at", "change_id")

# Possible outcomes of an upsert for each row.
ACTIONS = ("inserted", "updated", "unchanged")

# Use several salt values per task to smooth out uneven hash distribution.
_SALTS_PER_TASK = 8


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def top_n_per_key(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in ``rank_col``.

    Spark applies the window group limit in every task before the shuffle (for ``n`` up to 1000 by
    default), so a hot key shuffles at most ``n`` rows per task.
    """
    row_num = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return rows.withColumn(rank_col, row_num).filter(F.col(rank_col) <= n)


def first_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    return top_n_per_key(rows, key, order, 1, "_place").drop("_place")


def last_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    return first_per_key(rows, key, [F.desc(name) for name in order])


def flag_first(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], is_skewed: bool
) -> DataFrame:
    """Keep the boolean column ``first`` true on only the earliest flagged row of each key.

    All rows are kept, so a hot key cannot be reduced before the shuffle. If ``is_skewed``, rows are
    first ranked within salt buckets, and only each bucket's flagged row is ranked across the key.
    """

    def flag_first_in_partition(
        df: DataFrame, partition_cols: Sequence[str]
    ) -> DataFrame:
        row_num = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(F.desc("first"), *order)
        )
        return df.withColumn("first", F.col("first") & (row_num == 1))

    if not is_skewed:
        return flag_first_in_partition(rows, key)
    salted_key = [*key, "_heat"]
    salt = F.pmod(
        F.xxhash64(*order), _SALTS_PER_TASK * shuffle_partitions(rows.sparkSession)
    )
    salted = flag_first_in_partition(
        rows.withColumn("_heat", salt).repartition(*salted_key), salted_key
    )
    result = flag_first_in_partition(
        salted.withColumn("_heat", F.expr("IF(first, -1, _heat)")), salted_key
    )
    return result.drop("_heat")


def latest_change_per_key(changes: DataFrame, key: Sequence[str]) -> DataFrame:
    return last_per_key(changes, key, CHANGE_ORDER)


def full_outer_join_by_key(
    stored: DataFrame, incoming: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Full outer join on ``key``, nesting each side's values in a ``stored`` or ``incoming`` struct.

    A struct is null where its side lacks the key. Keys must be unique on each side.
    """

    def nest_values(rows: DataFrame, name: str) -> DataFrame:
        value_cols = [column for column in rows.columns if column not in key]
        return rows.select(*key, F.struct(*value_cols).alias(name))

    return nest_values(stored, "stored").join(
        nest_values(incoming, "incoming"), list(key), "full"
    )


def upsert(
    stored: DataFrame,
    changes: DataFrame,
    table: Table,
    order: Sequence[str] = CHANGE_ORDER,
    given: str | None = None,
) -> DataFrame:
    """Apply the latest change per key, and add an ``action`` column holding one of ``ACTIONS``.

    A change overwrites the entire stored row, nulls included. For partial updates, ``given`` names
    an array column in ``changes`` with one entry per table column; a null entry keeps the stored
    value. Stored rows ruled out by the changed-key filter pass through without a shuffle.
    ``changes`` should be cheap to read.
    """

    def build_merge_expr(name: str) -> str:
        presence_expr = (
            f"incoming.{given}[{table.columns.index(name)}]" if given else "incoming"
        )
        return (
            f"IF({presence_expr} IS NOT NULL, incoming.{name}, stored.{name}) AS {name}"
        )

    candidates, unaffected = ChangedKeys(changes, table.spread_column).split(stored)
    is_unchanged = " AND ".join(
        f"{name} <=> stored.{name}" for name in table.value_columns
    )
    return (
        full_outer_join_by_key(
            candidates, last_per_key(changes, table.key, order), table.key
        )
        .selectExpr(*table.key, *map(build_merge_expr, table.value_columns), "stored")
        .selectExpr(
            *table.columns,
            f"""CASE WHEN stored IS NULL THEN 'inserted' WHEN {is_unchanged} THEN 'unchanged'
                     ELSE 'updated' END AS action""",
        )
        .union(unaffected.selectExpr(*table.columns, "'unchanged' AS action"))
    )
