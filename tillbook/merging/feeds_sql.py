"""DuckDB reference queries for the change feed merges, used to cross-check the Spark jobs."""

from tillbook.schema import ORDER_ITEMS, STORE_ORDERS, Table


def latest(feed: str, table: Table) -> str:
    """Build a subquery that selects the latest feed row for each key."""
    return f"""(
        FROM {feed}
        QUALIFY row_number() OVER (
            PARTITION BY {", ".join(table.key)} ORDER BY changed_at DESC, change_id DESC) = 1)"""


def merged_table_sql(feed: str, table: Table) -> str:
    """Build a subquery that returns a stored table with the latest feed rows upserted."""
    columns = ", ".join(table.columns)
    join_key = ", ".join(table.key)
    return f"""(
        SELECT {columns} FROM {latest(feed, table)}
        UNION ALL
        SELECT {columns} FROM {table.name} ANTI JOIN {feed} USING ({join_key}))"""


def _with_action(feed: str, table: Table) -> str:
    is_unchanged = " AND ".join(
        f"new.{name} IS NOT DISTINCT FROM old.{name}" for name in table.columns
    )
    return f"""
        SELECT new.*,
               CASE WHEN old.order_id IS NULL THEN 'inserted' WHEN {is_unchanged} THEN 'unchanged'
                    ELSE 'updated' END AS action
        FROM {merged_table_sql(feed, table)} new LEFT JOIN {table.name} old USING ({", ".join(table.key)})"""


UPSERT_ORDERS = _with_action("order_feed", STORE_ORDERS)

UPSERT_ORDER_ITEMS = f"""
WITH accepted AS (
    FROM order_item_feed
    WHERE order_id IN (SELECT order_id FROM store_orders UNION SELECT order_id FROM order_feed)
      AND (product_id IS NULL OR product_id IN (SELECT product_id FROM products))
)
{_with_action("accepted", ORDER_ITEMS)}
"""

ORDER_STATUS_HISTORY = """
WITH marked AS (
    SELECT *,
        row_number() OVER w = 1 OR order_status IS DISTINCT FROM lag(order_status) OVER w AS opens
    FROM (SELECT DISTINCT * FROM order_feed)
    WINDOW w AS (PARTITION BY order_id ORDER BY changed_at, change_id)
),
numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY order_id ORDER BY changed_at, change_id) AS period
    FROM marked
)
SELECT order_id, period::INT AS period_no, order_status, min(changed_at) AS valid_from,
       lead(min(changed_at)) OVER (PARTITION BY order_id ORDER BY period) AS valid_to,
       count(*) AS changes
FROM numbered
GROUP BY order_id, period, order_status
"""
