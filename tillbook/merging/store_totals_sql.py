"""DuckDB query that fully recomputes store totals, used to cross-check the incremental refresh."""

from tillbook.merging.feeds_sql import merged_table_sql
from tillbook.schema import ORDER_ITEMS, STORE_ORDERS


def _store_sales_sql(orders: str, lines: str) -> str:
    return f"""(
        SELECT store_id, coalesce(sum(quantity::BIGINT * list_price), 0)::DECIMAL(38,2) AS sales
        FROM stores LEFT JOIN {orders} USING (store_id) LEFT JOIN {lines} USING (order_id)
        GROUP BY ALL)"""


REFRESH_SALES_BY_STORE = f"""
SELECT store_id, old.sales AS sales_before, new.sales AS sales_after,
       new.sales - old.sales AS difference
FROM {_store_sales_sql("store_orders", "order_items")} old
JOIN {_store_sales_sql(merged_table_sql("order_feed", STORE_ORDERS), merged_table_sql("order_item_feed", ORDER_ITEMS))} new
USING (store_id)
"""
