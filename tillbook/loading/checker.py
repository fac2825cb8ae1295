"""Validate all records in a delivery, parent tables first, so that rejections cascade."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.loading import rules
from tillbook.loading.suspects import split_suspect_records
from tillbook.operators.concurrent import run_in_dependency_order
from tillbook.operators.keyed import union_all
from tillbook.operators.skew import has_hot_key, probe
from tillbook.schema import Table
from tillbook.sources.delivery import Delivery
from tillbook.sources.scratch import materialize

log = logging.getLogger(__name__)

# Tables with at most this many records fit in a single task, so they are validated in one pass.
SMALL_TABLE_RECORDS = 100_000


class DeliveryValidator:
    """Validates the tables in a delivery and materializes the results as temporary tables.

    Disabling ``keep_lines`` nulls the raw ``line`` text without affecting the validation results.
    """

    def __init__(self, delivery: Delivery, keep_lines: bool = True):
        self._delivery = delivery
        self._keep_lines = keep_lines
        # The delivery is already filtered to declared tables, so this collects at most nine rows.
        self._records = dict(
            delivery.files.groupBy("table_name").sum("records").collect()
        )

    def has_records(self, table: Table) -> bool:
        return bool(self._records.get(table.name))

    def tables(self, tables: Sequence[Table]) -> dict[str, DataFrame]:
        """Validate tables given in load order, checking foreign keys against valid parent rows."""

        def validate_table(
            table: Table, get_validated: Callable[[str], DataFrame]
        ) -> DataFrame:
            return self.table(
                table, lambda parent: rules.filter_valid(get_validated(parent))
            )

        return run_in_dependency_order(
            self._delivery.lines.sparkSession, tables, validate_table
        )

    def table(
        self,
        table: Table,
        get_parent_df: Callable[[str], DataFrame],
        repeats_among: str = rules.IS_SOUND,
        loaded: DataFrame | None = None,
    ) -> DataFrame:
        """Validate one table's records. Only invalid records keep their raw ``line`` text.

        Keys that already exist in ``loaded`` count as duplicates. For large tables, only the keys
        and the suspect records are shuffled.
        """
        if table.name not in self._records:
            log.warning(
                "No file was delivered for %s; the table will be empty.", table.name
            )
        delivery = self._delivery.of_table(table)
        is_skewed = self._has_hot_key(delivery, table)
        records = rules.validate_cells(delivery, table)
        if not self._keep_lines:
            records = records.withColumn("line", F.lit(None).cast("string"))
        finalized_df = None
        if not self._is_small(table):
            staged_df = materialize(records, dense=True)
            records, finalized_df = split_suspect_records(
                staged_df, table, get_parent_df, loaded
            )
        records = rules.check_references(records, table, get_parent_df)
        if loaded is not None:
            records = rules.flag_existing_keys(records, table, loaded)
        records = rules.flag_duplicate_keys(records, table, is_skewed, repeats_among)
        validated_df = materialize(rules.clear_valid_raw_lines(records))
        if finalized_df is None:
            return validated_df
        return validated_df.unionByName(rules.clear_valid_raw_lines(finalized_df))

    def _is_small(self, table: Table) -> bool:
        return self._records.get(table.name, 0) <= SMALL_TABLE_RECORDS

    def _has_hot_key(self, delivery: Delivery, table: Table) -> bool:
        if self._is_small(table):
            return False
        sample = replace(delivery, lines=probe(delivery.lines))
        return has_hot_key(rules.validate_cells(sample, table), [table.spread_column])


def union_rejects(validated: Mapping[str, DataFrame]) -> DataFrame:
    """Union the rejected records of several tables, tagging each with its ``table_name``."""
    return union_all(
        rules.select_rejects(records).selectExpr(f"'{name}' AS table_name", "*")
        for name, records in validated.items()
    )
