"""DuckDB SQL equivalents of the integrity checks, for cross-checking the Spark plans."""

from collections.abc import Iterator

from tillbook.schema import LOAD_ORDER, Table


def _iter_constraint_checks(table: Table) -> Iterator[tuple[str, str, str]]:
    yield ",".join(
        table.key
    ), "unique", f"count(*) - count(DISTINCT [{', '.join(table.key)}])"
    for name in table.required_columns:
        yield name, "required", f"count(*) - count({name})"
    for field in table.fields:
        if field.max_length:
            yield field.name, "length", f"count(nullif({field.name}[{field.max_length + 1}], ''))"


STORED_RULE_AUDIT = " UNION ALL ".join(
    f"""
    SELECT '{table.name}' AS table_name, '{column}' AS column_name, '{rule}' AS rule,
           {count_sql} AS violations
    FROM {table.name}"""
    for table in LOAD_ORDER
    for column, rule, count_sql in _iter_constraint_checks(table)
)

FOREIGN_KEY_AUDIT = " UNION ALL ".join(
    f"""
    SELECT '{table.name}' AS table_name, '{field.name}' AS column_name,
           '{field.parent}' AS parent_table,
           count(*) AS total_rows,
           count(*) - count(child.{field.name}) AS null_rows,
           count(child.{field.name}) - count(parent.{field.name}) AS orphan_rows,
           count(DISTINCT child.{field.name}) - count(DISTINCT parent.{field.name}) AS orphan_values
    FROM {table.name} child LEFT JOIN {field.parent} parent USING ({field.name})"""
    for table in LOAD_ORDER
    for field in table.references
)

CASCADE_ORPHANS = """
WITH gone_products AS (
    SELECT product_id FROM products
    WHERE (brand_id NOTNULL AND brand_id NOT IN (SELECT brand_id FROM brands))
       OR (category_id NOTNULL AND category_id NOT IN (SELECT category_id FROM categories))
),
gone_staffs AS (
    SELECT staff_id FROM staffs
    WHERE store_id NOTNULL AND store_id NOT IN (SELECT store_id FROM stores)
),
gone_orders AS (
    SELECT order_id,
           (customer_id NOTNULL AND customer_id NOT IN (SELECT customer_id FROM customers))
           OR (store_id NOTNULL AND store_id NOT IN (SELECT store_id FROM stores))
           OR (staff_id NOTNULL AND staff_id NOT IN (SELECT staff_id FROM staffs)) AS orphan
    FROM store_orders
    WHERE orphan OR staff_id IN (FROM gone_staffs)
),
gone_items AS (
    SELECT order_id, item_id,
           order_id NOT IN (SELECT order_id FROM store_orders)
           OR (product_id NOTNULL AND product_id NOT IN (SELECT product_id FROM products)) AS orphan
    FROM order_items
    WHERE orphan OR order_id IN (SELECT order_id FROM gone_orders)
       OR product_id IN (FROM gone_products)
),
gone_stocks AS (
    SELECT store_id, product_id,
           store_id NOT IN (SELECT store_id FROM stores)
           OR product_id NOT IN (SELECT product_id FROM products) AS orphan
    FROM stocks
    WHERE orphan OR product_id IN (FROM gone_products)
),
gone (table_name, key_1, key_2, orphan) AS (
    SELECT 'products', product_id, NULL, true FROM gone_products
    UNION ALL SELECT 'staffs', staff_id, NULL, true FROM gone_staffs
    UNION ALL SELECT 'store_orders', order_id, NULL, orphan FROM gone_orders
    UNION ALL SELECT 'order_items', * FROM gone_items
    UNION ALL SELECT 'stocks', * FROM gone_stocks
)
SELECT table_name, key_1, key_2, if(orphan, 'unknown_parent', 'removed_parent') AS cause FROM gone
"""

ORDER_CONSISTENCY_CHECKS = """
SELECT order_id, 'shipped_before_order' AS problem FROM store_orders WHERE shipped_date < order_date
UNION
SELECT order_id, 'due_before_order' FROM store_orders WHERE required_date < order_date
UNION
SELECT order_id, 'seller_of_other_store' FROM store_orders JOIN staffs USING (staff_id)
WHERE staffs.store_id != store_orders.store_id
UNION
SELECT order_id, 'no_lines' FROM store_orders ANTI JOIN order_items USING (order_id)
UNION
SELECT order_id, 'discount_out_of_range' FROM store_orders JOIN order_items USING (order_id)
WHERE discount < 0 OR discount > 1
UNION
SELECT order_id, 'product_twice' FROM store_orders JOIN order_items USING (order_id)
GROUP BY order_id HAVING count(product_id) > count(DISTINCT product_id)
"""
