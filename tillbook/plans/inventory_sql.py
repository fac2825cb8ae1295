"""DuckDB SQL equivalents of the inventory analyses, used to cross-check the Spark plans."""

INVENTORY_VALUE = """
SELECT store_id, category_name, count(*) AS products,
       count(*) FILTER (quantity <= 0) AS out_of_stock,
       count(*) - count(quantity::BIGINT * list_price) AS unvalued,
       coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(quantity::BIGINT * list_price), 0)::DECIMAL(38,2) AS stock_value
FROM stocks
JOIN stores USING (store_id)
JOIN products USING (product_id)
LEFT JOIN categories USING (category_id)
GROUP BY ALL
"""

STOCK_DAYS_OF_COVER = """
WITH sales AS (
    SELECT store_id, product_id, order_date, quantity AS sold
    FROM order_items JOIN store_orders USING (order_id)
    WHERE quantity > 0
)
SELECT store_id, product_id, quantity,
       coalesce(sum(sold) FILTER (order_date BETWEEN '2023-10-03' AND '2023-12-31'), 0)::BIGINT
           AS units_90d,
       quantity::DOUBLE * 90 / nullif(units_90d, 0) AS days_of_cover,
       max(order_date) AS last_sale
FROM stocks LEFT JOIN sales USING (store_id, product_id)
GROUP BY store_id, product_id, quantity
"""

UNSTOCKED_DEMAND = """
WITH sales AS (
    SELECT store_id, product_id, sum(quantity)::BIGINT AS units_sold,
           count(DISTINCT order_id) AS orders
    FROM order_items
    JOIN products USING (product_id)
    JOIN store_orders USING (order_id)
    JOIN stores USING (store_id)
    WHERE quantity > 0
    GROUP BY ALL
)
SELECT sales.*, stocks.store_id IS NOT NULL AS listed,
       (SELECT coalesce(sum(other.quantity), 0)::BIGINT
        FROM stocks other SEMI JOIN stores USING (store_id)
        WHERE other.product_id = sales.product_id AND other.store_id != sales.store_id
          AND other.quantity > 0) AS units_elsewhere
FROM sales LEFT JOIN stocks USING (store_id, product_id)
WHERE (stocks.quantity > 0) IS NOT TRUE
"""

ALLOCATE_STOCK_TO_OPEN_ORDERS = """
WITH queued AS (
    SELECT order_id, item_id, store_id, product_id, order_items.quantity,
           greatest(stocks.quantity, 0) AS stock,
           sum(order_items.quantity) OVER (
               PARTITION BY store_id, product_id ORDER BY order_date NULLS LAST, order_id, item_id
           ) AS asked
    FROM order_items JOIN store_orders USING (order_id)
    LEFT JOIN stocks USING (store_id, product_id)
    WHERE product_id IS NOT NULL AND store_id IS NOT NULL AND order_items.quantity > 0
      AND shipped_date IS NULL
)
SELECT order_id, item_id, store_id, product_id, quantity,
       (least(stock, asked) - least(stock, asked - quantity))::INT AS allocated,
       quantity - allocated AS shortfall
FROM queued
"""

# Builds cumulative surplus and shortage ranges per product, then intersects them across stores.
PLAN_STOCK_TRANSFERS = """
WITH demand AS (
    SELECT store_id, product_id, sum(quantity) AS wanted
    FROM order_items JOIN store_orders USING (order_id)
    WHERE quantity > 0 AND product_id IS NOT NULL AND shipped_date IS NULL
    GROUP BY ALL
),
balances AS (
    SELECT store_id, product_id, (greatest(quantity, 0) - coalesce(wanted, 0))::BIGINT AS balance
    FROM stocks FULL JOIN demand USING (store_id, product_id)
    WHERE store_id IN (SELECT store_id FROM stores)
),
ranges AS (
    SELECT *,
           sum(abs(balance)) OVER (
               PARTITION BY product_id, balance > 0 ORDER BY abs(balance) DESC, store_id) AS high,
           high - abs(balance) AS low
    FROM balances
)
SELECT product_id, spare.store_id AS from_store_id, lacking.store_id AS to_store_id,
       (least(spare.high, lacking.high) - greatest(spare.low, lacking.low))::BIGINT AS units
FROM ranges spare JOIN ranges lacking USING (product_id)
WHERE spare.balance > 0 AND lacking.balance < 0 AND units > 0
"""
