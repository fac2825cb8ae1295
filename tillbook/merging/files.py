"""Upsert delivered files into the stored tables, or diff them against those tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillbook.loading import rules
from tillbook.loading.checker import union_rejects
from tillbook.loading.counts import sum_counts_by_table
from tillbook.operators.concurrent import run_in_dependency_order
from tillbook.operators.keyed import (
    ACTIONS,
    first_per_key,
    full_outer_join_by_key,
    upsert,
)
from tillbook.schema import CUSTOMERS, LOAD_ORDER, PRODUCTS, Table
from tillbook.sources.delivery import FILE_ORDER, Source, open_delivery
from tillbook.sources.releases import new_release
from tillbook.sources.scratch import keeps_only_result, materialize, temporaries
from tillbook.sources.tables import Tables


def upsert_customers_from_files(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    source: Source | None = None,
) -> DataFrame:
    """Upsert delivered customer files, and return each customer with its merge action.

    The last valid record per customer wins. It overwrites the columns present in its file, even
    with nulls, and leaves the others unchanged. Invalid records are written to ``rejects``. Files
    are read from ``source``, which defaults to ``data_dir``.
    """
    merged, _ = _upsert_from_files(spark, data_dir, target, source, [CUSTOMERS])
    return merged[CUSTOMERS.name]


def upsert_tables_from_files(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    source: Source | None = None,
) -> DataFrame:
    """Upsert a delivery into the nine tables, and return action and reject counts per table.

    Use this for incremental deliveries, where a full refresh would drop the rows not delivered.
    Records are applied as in ``upsert_customers_from_files``. Foreign keys must match a stored row
    or one in the same delivery. All nine tables are published atomically.
    """
    merged, rejects = _upsert_from_files(spark, data_dir, target, source, LOAD_ORDER)
    action_exprs = [f"int(action = '{action}') AS {action}" for action in ACTIONS]
    return sum_counts_by_table(
        *[
            df.selectExpr(f"'{name}' AS table_name", *action_exprs)
            for name, df in merged.items()
        ],
        rejects.selectExpr("table_name", "1 AS rejected"),
    )


@keeps_only_result
def diff_product_files(
    spark: SparkSession, data_dir: str, source: Source | None = None
) -> DataFrame:
    """Return the products that delivered files would add, change or remove in the catalogue.

    Each product's first record with valid cells is compared; foreign keys are not checked. Files
    are read from ``source``, which defaults to ``data_dir``.
    """
    delivery = open_delivery(spark, data_dir if source is None else source, [PRODUCTS])
    # Materialize the records so Spark does not repeat the conversion in the downstream filter.
    records = materialize(rules.validate_cells(delivery, PRODUCTS).drop("line"))
    deduplicated_df = first_per_key(
        rules.filter_valid(records), PRODUCTS.key, FILE_ORDER
    )
    incoming_df = deduplicated_df.select(PRODUCTS.columns)
    changed_columns_sql = ", ".join(
        f"IF(stored.{name} <=> incoming.{name}, NULL, '{name}')"
        for name in PRODUCTS.value_columns
    )
    return (
        full_outer_join_by_key(
            Tables(spark, data_dir)["products"], incoming_df, PRODUCTS.key
        )
        .filter("NOT (stored <=> incoming)")
        .selectExpr(
            "*",
            """CASE WHEN stored IS NULL THEN 'new' WHEN incoming IS NULL THEN 'gone'
                    ELSE 'changed' END AS change""",
        )
        .selectExpr(
            "product_id",
            "change",
            f"IF(change = 'changed', concat_ws(',', {changed_columns_sql}), NULL) AS changed_columns",
            "stored.list_price AS old_price",
            "incoming.list_price AS new_price",
        )
    )


def _upsert_from_files(
    spark: SparkSession,
    data_dir: str,
    target: str | None,
    source: Source | None,
    tables: Sequence[Table],
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Upsert and publish ``tables``, given in load order. Return the merged tables and rejects."""
    existing_tables = Tables(spark, data_dir)
    validated: dict[str, DataFrame] = {}
    with temporaries(spark), new_release(spark, target) as release:
        delivery = open_delivery(spark, data_dir if source is None else source, tables)

        def upsert_table(
            table: Table, rows_of: Callable[[str], DataFrame]
        ) -> DataFrame:
            records = rules.check_references(
                rules.validate_cells(delivery, table), table, rows_of
            )
            validated[table.name] = materialize(rules.clear_valid_raw_lines(records))
            column_positions = delivery.of_table(table).files.select(
                "file_id", "positions"
            )
            changes = (
                rules.filter_valid(validated[table.name])
                .drop("line")
                .join(column_positions, "file_id")
            )
            merged_df = upsert(
                existing_tables[table.name],
                changes,
                table,
                order=FILE_ORDER,
                given="positions",
            )
            return release.write(table.name, merged_df)

        merged = run_in_dependency_order(spark, tables, upsert_table)
        return merged, release.write(
            "rejects", union_rejects(validated), partition_by=["table_name"]
        )
