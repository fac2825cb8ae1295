"""Integrity checks for the stored tables, since Parquet does not enforce their constraints."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.money import coalesce_zero
from tillbook.operators.keyed import union_all
from tillbook.schema import DECLARED_TABLES, LOAD_ORDER, Table
from tillbook.sources.releases import new_release
from tillbook.sources.tables import Tables, local_table

# Predicates that flag inconsistencies in an order's dates, seller or lines.
ORDER_PROBLEMS = {
    "shipped_before_order": "shipped_date < order_date",
    "due_before_order": "required_date < order_date",
    "seller_of_other_store": "seller_store_id != store_id",
    "no_lines": "has_lines IS NULL",
    "discount_out_of_range": "odd_discount",
    "product_twice": "repeated_product",
}


def audit_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored rows that violate each "unique", "required" and "length" constraint.

    A load enforces these constraints, but other writers and unvalidated feeds do not. For duplicate
    keys, all rows but one per key count as ``violations``.
    """
    tables = Tables(spark, data_dir)
    results = []
    for table in LOAD_ORDER:
        df = tables[table.name]
        name_expr = f"'{table.name}' AS table_name"
        checks = [
            (column, "required", f"{column} IS NULL")
            for column in table.required_columns
        ]
        checks += [
            (field.name, "length", f"length({field.name}) > {field.max_length}")
            for field in table.fields
            if field.max_length
        ]
        check_exprs = ", ".join(
            "'{}', '{}', count_if({})".format(*check) for check in checks
        )
        unique_expr = f"'{','.join(table.key)}', 'unique', coalesce(sum(count - 1), 0)"
        aliases = "(column_name, rule, violations)"
        results += [
            df.selectExpr(
                name_expr, f"stack({len(checks)}, {check_exprs}) AS {aliases}"
            ),
            df.groupBy(*table.key)
            .count()
            .selectExpr(name_expr, f"stack(1, {unique_expr}) AS {aliases}"),
        ]
    return union_all(results)


def audit_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null and orphaned rows for each declared foreign key.

    Each foreign key is checked independently, and each distinct value is looked up only once.
    """
    tables = Tables(spark, data_dir)
    table_dfs = {table.name: tables[table.name] for table in LOAD_ORDER}
    table_ids = {table.name: index for index, table in enumerate(LOAD_ORDER)}
    foreign_keys = [
        (table, field) for table in LOAD_ORDER for field in table.references
    ]
    fk_values = union_all(
        table_dfs[table.name].selectExpr(
            f"{fk_id} AS reference_no",
            f"{table_ids[field.parent]} AS parent_no",
            f"{field.name} AS value",
        )
        for fk_id, (table, field) in enumerate(foreign_keys)
    )
    parent_keys = union_all(
        table_dfs[name].selectExpr(
            f"{table_ids[name]} AS parent_no",
            f"{DECLARED_TABLES[name].key[0]} AS value",
            "true AS known",
        )
        for name in sorted({field.parent for _, field in foreign_keys})
    )
    is_orphan = "value IS NOT NULL AND known IS NULL"
    counts = (
        fk_values.groupBy("reference_no", "parent_no", "value")
        .agg(F.count("*").alias("rows"))
        .join(parent_keys, ["parent_no", "value"], "left")
        .groupBy("reference_no")
        .agg(
            F.expr("sum(rows) AS total_rows"),
            F.expr("sum(rows) FILTER (WHERE value IS NULL) AS null_rows"),
            F.expr(f"sum(rows) FILTER (WHERE {is_orphan}) AS orphan_rows"),
            F.expr(f"count_if({is_orphan}) AS orphan_values"),
        )
    )
    fk_metadata = local_table(
        spark,
        [
            (fk_id, table.name, fk.name, fk.parent)
            for fk_id, (table, fk) in enumerate(foreign_keys)
        ],
        "reference_no int, table_name string, column_name string, parent_table string",
    )
    return fk_metadata.join(counts, "reference_no", "left").select(
        *fk_metadata.columns[1:],
        *[coalesce_zero(name).alias(name) for name in counts.columns[1:]],
    )


def cascade_delete_orphans(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write all nine tables without orphans or their dependants, and return the deleted keys.

    ``cause`` is "unknown_parent" if one of the row's foreign keys has no matching parent, and
    "removed_parent" if the row was deleted only by cascade. The input is not modified.
    """
    tables = Tables(spark, data_dir)
    causes: dict[str, DataFrame] = {}
    for table in LOAD_ORDER:
        causes[table.name] = _keys_with_removal_cause(tables[table.name], table, causes)
    removals = union_all(
        causes[table.name]
        .filter("cause IS NOT NULL")
        .toDF(*_generic_key_columns(table), "cause")
        .withColumn("table_name", F.lit(table.name))
        for table in LOAD_ORDER
        if table.references
    ).select("table_name", "key_1", "key_2", "cause")

    with new_release(spark, target) as release:
        removed = release.write("removed_rows", removals, partition_by=["table_name"])
        release.write_all(
            {
                table.name: _without(tables[table.name], table, removed)
                for table in LOAD_ORDER
            }
        )
    return removed


def order_consistency_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders with inconsistencies in their dates, seller or lines.

    Returns one row per order and failed check in ``ORDER_PROBLEMS``. A comparison that evaluates
    to null does not count as a failure.
    """
    tables = Tables(spark, data_dir)
    line_flags = (
        tables["order_items"]
        .groupBy("order_id", "product_id")
        .agg(
            F.expr("count(product_id) > 1 AS repeated_product"),
            F.expr("bool_or(discount NOT BETWEEN 0 AND 1) AS odd_discount"),
        )
        .groupBy("order_id")
        .agg(
            F.bool_or("repeated_product").alias("repeated_product"),
            F.bool_or("odd_discount").alias("odd_discount"),
            F.lit(True).alias("has_lines"),
        )
    )
    sellers = tables["staffs"].selectExpr("staff_id", "store_id AS seller_store_id")
    check_exprs = ", ".join(
        f"IF({cond}, '{name}', NULL)" for name, cond in ORDER_PROBLEMS.items()
    )
    return (
        tables["store_orders"]
        .join(line_flags, "order_id", "left")
        .join(sellers, "staff_id", "left")
        .selectExpr("order_id", f"explode(array({check_exprs})) AS problem")
        .filter("problem IS NOT NULL")
    )


def _keys_with_removal_cause(
    rows: DataFrame, table: Table, causes: Mapping[str, DataFrame]
) -> DataFrame:
    """Return each row's key and removal ``cause``, which is null for retained rows."""
    orphan_conditions = ["false"]
    cascade_conditions = ["false"]
    for field in table.references:
        removed_col = f"{field.name}_gone"
        parent = causes[field.parent].selectExpr(
            field.name, f"cause IS NOT NULL AS {removed_col}"
        )
        rows = rows.join(parent, field.name, "left")
        orphan_conditions.append(
            f"({field.name} IS NOT NULL AND {removed_col} IS NULL)"
        )
        cascade_conditions.append(removed_col)
    return rows.selectExpr(
        *table.key,
        f"""CASE WHEN {" OR ".join(orphan_conditions)} THEN 'unknown_parent'
                 WHEN {" OR ".join(cascade_conditions)} THEN 'removed_parent' END AS cause""",
    )


def _without(rows: DataFrame, table: Table, removed: DataFrame) -> DataFrame:
    if not table.references:
        return rows
    removed_keys = removed.filter(f"table_name = '{table.name}'").select(
        _generic_key_columns(table)
    )
    return rows.join(removed_keys.toDF(*table.key), list(table.key), "left_anti")


def _generic_key_columns(table: Table) -> list[str]:
    return ["key_1", "key_2"][: len(table.key)]
