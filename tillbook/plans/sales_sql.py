"""DuckDB SQL equivalents of the sales analyses, used to cross-check the Spark plans."""

from tillbook.plans.totals_sql import GROSS, NET, NET_TOTAL

MONTHLY_STORE_SALES = f"""
WITH monthly AS (
    SELECT store_id, date_trunc('month', order_date)::DATE AS month, store_name,
           count(DISTINCT order_id) AS orders, sum(quantity)::BIGINT AS units,
           sum({GROSS}) AS gross, sum({NET}) AS net
    FROM order_items JOIN store_orders USING (order_id) JOIN stores USING (store_id)
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
SELECT monthly.*, earlier.net AS net_year_before
FROM monthly LEFT JOIN monthly earlier
  ON earlier.store_id = monthly.store_id AND earlier.month = monthly.month - INTERVAL 12 MONTH
"""

SALES_SUBTOTALS = f"""
SELECT (3 - bit_count(grouping(year, category_name, brand_name)))::INT AS level,
       year, category_name, brand_name,
       count(*) AS lines, count(DISTINCT order_id) AS orders, {NET_TOTAL} AS net
FROM order_items
JOIN (SELECT order_id, year(order_date)::INT AS year FROM store_orders) USING (order_id)
JOIN products USING (product_id)
LEFT JOIN categories USING (category_id)
LEFT JOIN brands USING (brand_id)
GROUP BY ROLLUP (year, category_name, brand_name)
"""

DAILY_SALES_TREND = f"""
WITH daily AS (
    SELECT store_id, order_date, sum({NET}) AS amount
    FROM order_items JOIN store_orders USING (order_id)
    GROUP BY ALL
),
calendar AS (
    SELECT store_id,
           unnest(range(DATE '2021-01-01', DATE '2024-01-01', INTERVAL 1 DAY))::DATE AS day
    FROM stores
)
SELECT calendar.store_id, day,
       coalesce(sum(amount) FILTER (order_date = day), 0) AS net,
       coalesce(sum(amount) FILTER (order_date > day - 7), 0) AS net_7d,
       coalesce(sum(amount) FILTER (order_date > day - 28), 0) AS net_28d,
       coalesce(sum(amount) FILTER (year(order_date) = year(day)), 0) AS net_ytd
FROM calendar LEFT JOIN daily
  ON daily.store_id = calendar.store_id AND order_date BETWEEN day - 366 AND day
GROUP BY ALL
"""

TOP_PRODUCTS_PER_CATEGORY = f"""
WITH sales AS (
    SELECT category_id, year(order_date)::INT AS year, product_id, product_name,
           sum(quantity)::BIGINT AS units, sum({NET}) AS net
    FROM order_items
    JOIN store_orders USING (order_id)
    JOIN products USING (product_id)
    JOIN categories USING (category_id)
    WHERE order_date IS NOT NULL AND {NET} IS NOT NULL
    GROUP BY ALL
)
SELECT category_id, year,
       row_number() OVER (PARTITION BY category_id, year ORDER BY net DESC, product_id)::INT
           AS position,
       product_id, product_name, units, net
FROM sales
QUALIFY position <= 5
"""

PRODUCT_ABC_CLASSES = f"""
WITH sales AS (
    SELECT product_id, {NET_TOTAL} AS net
    FROM products LEFT JOIN order_items USING (product_id)
    GROUP BY ALL
),
ranked AS (
    SELECT product_id, row_number() OVER w AS position, sum(net) OVER w - net AS ahead,
           sum(net) OVER () AS total
    FROM sales
    WHERE net > 0
    WINDOW w AS (ORDER BY net DESC, product_id)
)
SELECT product_id, net, position, ahead::DOUBLE / total::DOUBLE AS share_before,
       CASE WHEN position IS NULL THEN 'none' WHEN ahead * 5 < total * 4 THEN 'A'
            WHEN ahead * 20 < total * 19 THEN 'B' ELSE 'C' END AS abc_class
FROM sales LEFT JOIN ranked USING (product_id)
"""
