"""DuckDB SQL equivalents of the standard reports, for cross-checking the Spark plans."""

FIRST_CUSTOMERS = "FROM customers ORDER BY customer_id LIMIT 10"

ORDERS_BY_CITY = """
SELECT city, count(*) AS order_count
FROM store_orders JOIN customers USING (customer_id)
GROUP BY ALL
"""

AVG_PRICE_BY_CATEGORY = """
SELECT category_name, avg(list_price) AS avg_price
FROM categories JOIN products USING (category_id)
GROUP BY ALL
"""

PRICE_RANGE_BY_BRAND = """
SELECT brand_name, min(list_price) AS min_price, max(list_price) AS max_price
FROM brands JOIN products USING (brand_id)
GROUP BY ALL
"""

SALES_BY_STORE = """
SELECT store_name, sum(list_price * quantity::BIGINT)::DECIMAL(38,2) AS total_sales
FROM stores JOIN store_orders USING (store_id) JOIN order_items USING (order_id)
GROUP BY ALL
"""

UNITS_BY_CATEGORY = """
SELECT category_name, sum(quantity)::BIGINT AS total_quantity
FROM categories JOIN products USING (category_id) JOIN order_items USING (product_id)
GROUP BY ALL
"""

AVG_DISCOUNT_BY_PRODUCT = """
SELECT product_name, avg(discount) AS avg_discount
FROM products JOIN order_items USING (product_id)
GROUP BY ALL
"""

STAFF_ACTIVITY_BY_STORE = """
SELECT store_name,
       count(*) FILTER (active) AS active_staff,
       count(*) FILTER (NOT active) AS inactive_staff
FROM stores JOIN staffs USING (store_id)
GROUP BY ALL
"""

SPEND_BY_CUSTOMER = """
WITH spend AS (
    SELECT customer_id,
           sum(list_price * quantity::BIGINT * (1 - discount))::DECIMAL(38,4) AS total_spent
    FROM store_orders JOIN order_items USING (order_id)
    GROUP BY ALL
)
SELECT first_name || ' ' || last_name AS customer_name, total_spent
FROM spend JOIN customers USING (customer_id)
"""

STOCK_LISTING = """
SELECT store_name, product_name, quantity
FROM stocks JOIN products USING (product_id) JOIN stores USING (store_id)
"""

# English has no locale tailoring in the Unicode Collation Algorithm, so it uses the root order.
STOCK_LISTING_DICTIONARY_ORDER = """
SELECT store_id, product_id,
       row_number() OVER (
           ORDER BY store_name COLLATE en NULLS LAST, product_name COLLATE en, store_id, product_id
       ) AS position,
       store_name, product_name, quantity
FROM stocks JOIN products USING (product_id) JOIN stores USING (store_id)
"""
