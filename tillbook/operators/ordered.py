"""Running totals, lag and lead over ordered groups of any size.

A plain window processes each group in a single task. When a group is too large for that, the rows
are range-partitioned into equal-sized slices, the window runs within each slice, and a small table
carries totals and boundary values between slices. Both plans give the same result.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.operators.skew import has_hot_key, probe
from tillbook.sources.scratch import materialize

SLICE = "_slice"
SEQUENCE = "_sequence"

NamedColumns = Mapping[str, Column]


@dataclass(frozen=True)
class OrderedGroups:
    """A window partitioned by the non-null ``group`` columns and totally ordered by ``order``.

    Call ``spread`` once, then call ``scan`` on the result as often as needed. With no group
    columns, all rows form one group.
    """

    group: Sequence[str]
    order: Sequence[Column | str]

    def spread(self, df: DataFrame, sized_like: DataFrame | None = None) -> DataFrame:
        """Range-partition ``df`` into slices if it has a hot key or there are no group columns.

        ``sized_like`` is an optional, cheaper DataFrame with similar group sizes to sample instead.
        """
        sample_df = probe(df if sized_like is None else sized_like)
        if self.group and not has_hot_key(sample_df, self.group):
            return df
        return self.slice(df)

    def slice(self, df: DataFrame) -> DataFrame:
        """Range-partition ``df`` without checking for skew, for groups known to be large."""
        return slice_in_order(df, [*self.group, *self.order])

    def scan(
        self,
        df: DataFrame,
        running: NamedColumns | None = None,
        overall: NamedColumns | None = None,
        previous: NamedColumns | None = None,
        following: NamedColumns | None = None,
    ) -> DataFrame:
        """Add window columns, specified as mappings from output name to input expression.

        ``running`` computes a cumulative sum including the current row, and ``overall`` the group
        total. ``previous`` and ``following`` compute the lag and lead within the group.
        """
        measures = _ScanMeasures(
            running or {}, overall or {}, previous or {}, following or {}
        )
        df = df.withColumns(measures.inputs)
        if SLICE in df.columns:
            return _scan_slices(df, self.group, measures)
        return df.withColumns(measures.over(self.group, self.order))


def slice_in_order(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition and sort ``df``, adding a slice id and an increasing sequence number.

    Spark resamples range boundaries on every action, so the result is materialized to fix them.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return materialize(
        sorted_df.withColumns(
            {SLICE: F.spark_partition_id(), SEQUENCE: F.monotonically_increasing_id()}
        )
    )


def number_rows(
    df: DataFrame, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Assign global row numbers from 1 in the given order, with one shuffle."""
    sliced = slice_in_order(df, order)
    rows_before = F.sum("rows").over(Window.orderBy(SLICE)) - F.col("rows")
    offsets = (
        sliced.groupBy(SLICE)
        .agg(F.count("*").alias("rows"), F.min(SEQUENCE).alias("first"))
        .select(SLICE, (rows_before + 1 - F.col("first")).alias("_offset"))
    )
    # Safe to broadcast: there is one offset per shuffle partition, regardless of row count.
    return sliced.join(F.broadcast(offsets), SLICE).select(
        *df.columns, (F.col(SEQUENCE) + F.col("_offset")).alias(output_col)
    )


@dataclass(frozen=True)
class _ScanMeasures:
    """The window columns of a scan. Each holds its input value until overwritten by its result."""

    running: NamedColumns
    overall: NamedColumns
    previous: NamedColumns
    following: NamedColumns

    @property
    def inputs(self) -> dict[str, Column]:
        return {**self.running, **self.overall, **self.previous, **self.following}

    def over(
        self, group_cols: Sequence[str], order: Sequence[Column | str]
    ) -> dict[str, Column]:
        window = Window.partitionBy(*group_cols).orderBy(*order)
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return {
            **{name: F.sum(name).over(running_window) for name in self.running},
            **{name: F.sum(name).over(full_window) for name in self.overall},
            **{name: F.lag(name).over(window) for name in self.previous},
            **{name: F.lead(name).over(window) for name in self.following},
        }


def _scan_slices(
    df: DataFrame, group_cols: Sequence[str], measures: _ScanMeasures
) -> DataFrame:
    partition_cols = [SLICE, *group_cols]
    window = Window.partitionBy(*partition_cols).orderBy(SEQUENCE)
    is_first = F.lag(SEQUENCE).over(window).isNull()
    is_last = F.lead(SEQUENCE).over(window).isNull()
    carry = F.col("_carried")
    results = measures.over(partition_cols, [SEQUENCE])
    for name in measures.running:
        results[name] = F.coalesce(
            results[name] + carry[name], results[name], carry[name]
        )
    for name in measures.overall:
        results[name] = F.coalesce(carry[name], results[name])
    for name in measures.previous:
        results[name] = F.when(is_first, carry[name]).otherwise(results[name])
    for name in measures.following:
        results[name] = F.when(is_last, carry[name]).otherwise(results[name])
    # Safe to broadcast: there are at most two rows per shuffle partition, regardless of row count.
    carries = F.broadcast(_compute_slice_carries(df, group_cols, measures))
    return (
        df.join(carries, partition_cols, "left").withColumns(results).select(df.columns)
    )


def _compute_slice_carries(
    df: DataFrame, group_cols: Sequence[str], measures: _ScanMeasures
) -> DataFrame:
    """Compute the values carried from other slices into the first and last group of each slice."""
    partition_cols = [SLICE, *group_cols]
    if group_cols:
        boundary_keys = [
            F.struct(*[agg_fn(name, SEQUENCE).alias(name) for name in group_cols])
            for agg_fn in (F.min_by, F.max_by)
        ]
        boundaries = df.groupBy(SLICE).agg(F.array(*boundary_keys).alias("ends"))
        df = df.join(
            F.broadcast(boundaries.select(SLICE, F.inline("ends"))),
            partition_cols,
            "left_semi",
        )
    partial_aggs = df.groupBy(*partition_cols).agg(
        *[F.sum(name).alias(name) for name in (*measures.running, *measures.overall)],
        *[F.max_by(name, SEQUENCE).alias(name) for name in measures.previous],
        *[F.min_by(name, SEQUENCE).alias(name) for name in measures.following],
    )
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy(SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_cols = measures.over(group_cols, [SLICE])
    carry_cols.update(
        {name: F.sum(name).over(preceding_window) for name in measures.running}
    )
    return partial_aggs.withColumns(carry_cols).select(
        *partition_cols, F.struct(*carry_cols).alias("_carried")
    )
