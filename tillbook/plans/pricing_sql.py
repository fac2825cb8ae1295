"""DuckDB SQL equivalents of the pricing analyses, used to cross-check the Spark plans."""

DISCOUNT_EFFECT_BY_CATEGORY = """
SELECT category_id, count(*) AS lines,
       if(min(discount) < max(discount), regr_slope(quantity, discount), NULL) AS slope,
       if(min(discount) < max(discount), regr_intercept(quantity, discount), NULL) AS intercept,
       coalesce(sum(quantity::BIGINT * order_items.list_price * discount), 0)::DECIMAL(38,4)
           AS discount_given
FROM order_items JOIN products USING (product_id) JOIN categories USING (category_id)
WHERE quantity IS NOT NULL AND discount IS NOT NULL
GROUP BY category_id
"""

SALE_PRICE_VS_CATALOGUE = """
WITH gaps AS (
    SELECT brand_id, year(order_date)::INT AS year, quantity,
           order_items.list_price - products.list_price AS gap
    FROM order_items
    JOIN store_orders USING (order_id)
    JOIN products USING (product_id)
    JOIN brands USING (brand_id)
)
SELECT brand_id, year,
       count(*) FILTER (gap < 0) AS lines_below,
       count(*) FILTER (gap = 0) AS lines_equal,
       count(*) FILTER (gap > 0) AS lines_above,
       coalesce(sum(quantity::BIGINT * gap), 0)::DECIMAL(38,2) AS price_gap
FROM gaps
WHERE year IS NOT NULL AND gap IS NOT NULL
GROUP BY ALL
"""
