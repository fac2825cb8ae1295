"""DuckDB batch queries that define the expected results of the order streams."""

from tillbook.merging.feeds_sql import latest
from tillbook.schema import STORE_ORDERS

_LATEST_ORDERS = latest("order_feed", STORE_ORDERS)

STREAM_UPSERT_ORDERS = f"""
SELECT {", ".join(STORE_ORDERS.columns)}, change_id, changed_at, changes
FROM {_LATEST_ORDERS}
JOIN (SELECT order_id, count(DISTINCT change_id) AS changes FROM order_feed GROUP BY ALL)
USING (order_id)
"""

STREAM_ORDERS_BY_CITY = f"""
SELECT city, count(*) AS order_count
FROM {_LATEST_ORDERS} JOIN customers USING (customer_id)
GROUP BY ALL
"""

STREAM_HOURLY_ORDER_CHANGES = """
SELECT to_timestamp(floor(epoch(changed_at) / 3600) * 3600) AS hour_start, order_status,
       count(*) FILTER (received_at <= changed_at + INTERVAL 6 HOUR) AS on_time,
       count(*) FILTER (received_at > changed_at + INTERVAL 6 HOUR) AS late
FROM (SELECT DISTINCT * FROM order_feed)
GROUP BY ALL
"""

STREAM_OVERDUE_ORDERS = f"""
WITH checked AS (
    SELECT *, (max(changed_at) OVER () AT TIME ZONE 'UTC')::DATE AS today FROM {_LATEST_ORDERS}
)
SELECT order_id, store_id, required_date, 'shipped_late' AS state,
       (shipped_date - required_date)::INT AS days_overdue
FROM checked WHERE shipped_date > required_date
UNION ALL
SELECT order_id, store_id, required_date, 'waiting', (today - required_date)::INT
FROM checked WHERE shipped_date IS NULL AND required_date < today
"""
