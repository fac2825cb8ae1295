"""DuckDB SQL equivalent of the sales fact table, used to cross-check the Spark job."""

from tillbook.plans.totals_sql import GROSS, NET

BUILD_SALES_FACT = f"""
SELECT order_id, item_id, order_date, date_trunc('month', order_date)::DATE AS order_month,
       store_id, store_name, customer_id, customers.city AS customer_city,
       product_id, product_name, brand_name, category_name,
       quantity, {GROSS} AS gross, {NET} AS net
FROM order_items
LEFT JOIN store_orders USING (order_id)
LEFT JOIN stores USING (store_id)
LEFT JOIN customers USING (customer_id)
LEFT JOIN products USING (product_id)
LEFT JOIN brands USING (brand_id)
LEFT JOIN categories USING (category_id)
"""
