"""DuckDB batch query that defines the expected result of the shortfall stream."""

from tillbook.merging.feeds_sql import latest
from tillbook.schema import ORDER_ITEMS

STREAM_STOCK_SHORTFALLS = f"""
WITH wanted AS (
    SELECT product_id, sum(quantity)::BIGINT AS ordered
    FROM {latest("order_item_feed", ORDER_ITEMS)}
    WHERE quantity > 0
    GROUP BY ALL
),
held AS (
    SELECT product_id, coalesce(sum(quantity) FILTER (quantity > 0), 0)::BIGINT AS in_stock
    FROM products LEFT JOIN stocks USING (product_id)
    GROUP BY ALL
)
SELECT product_id, ordered, in_stock, ordered - in_stock AS shortfall
FROM wanted JOIN held USING (product_id)
WHERE ordered > in_stock
"""
