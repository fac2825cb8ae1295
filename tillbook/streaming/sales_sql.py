"""DuckDB batch queries that define the expected results of the order line streams."""

STREAM_SALES_BY_STORE = """
SELECT store_name, count(*) AS lines,
       sum(list_price * quantity::BIGINT)::DECIMAL(38,2) AS total_sales
FROM stores JOIN store_orders USING (store_id) JOIN order_items USING (order_id)
GROUP BY ALL
"""

STREAM_MATCH_LINES_TO_ORDERS = """
SELECT DISTINCT line.change_id AS line_change_id, head.change_id AS order_change_id,
       line.order_id, item_id, store_id,
       (quantity::BIGINT * list_price * (1 - discount))::DECIMAL(38,4) AS net
FROM order_item_feed line LEFT JOIN order_feed head
  ON head.order_id = line.order_id
 AND abs(epoch_us(head.changed_at) - epoch_us(line.changed_at)) <= 600000000
"""
