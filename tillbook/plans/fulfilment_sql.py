"""DuckDB SQL equivalents of the fulfilment analyses, used to cross-check the Spark plans."""

SHIPPING_DELAYS_BY_STORE = """
WITH yearly AS (
    SELECT store_id, year(order_date)::INT AS year, count(*) AS orders,
           count(shipped_date) AS shipped,
           count(*) FILTER (shipped_date > required_date) AS late,
           list_sort(list((shipped_date - order_date)::INT)) AS delays
    FROM store_orders JOIN stores USING (store_id)
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (delays), list_avg(delays) AS avg_days,
       delays[(shipped * 50 + 99) // 100] AS median_days,
       delays[(shipped * 95 + 99) // 100] AS p95_days
FROM yearly
"""

DAILY_ORDER_BACKLOG = """
WITH calendar AS (
    SELECT store_id,
           unnest(range(DATE '2021-01-01', DATE '2024-01-01', INTERVAL 1 DAY))::DATE AS day
    FROM stores
)
SELECT calendar.store_id, day, count(order_id) AS open_orders,
       count(*) FILTER (required_date < day) AS overdue_orders
FROM calendar LEFT JOIN store_orders
  ON store_orders.store_id = calendar.store_id
 AND order_date <= day AND day < coalesce(shipped_date, DATE 'infinity')
GROUP BY ALL
"""
