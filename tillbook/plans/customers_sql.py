"""DuckDB reference queries for cross-checking the Spark customer analyses."""

from tillbook.plans.totals_sql import NET_TOTAL

_ORDERS = f"""
SELECT order_id, customer_id, order_date, {NET_TOTAL} AS net
FROM store_orders JOIN customers USING (customer_id) LEFT JOIN order_items USING (order_id)
WHERE order_date IS NOT NULL
GROUP BY ALL
"""

CUSTOMER_RFM_SCORES = f"""
WITH totals AS (
    SELECT customer_id, max(order_date) AS last_order, count(*) AS orders, sum(net) AS net
    FROM ({_ORDERS})
    GROUP BY ALL
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY last_order) - 1) // count(*) OVER ())::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY net) - 1) // count(*) OVER ())::INT AS monetary_score
FROM totals
"""

COHORT_RETENTION = """
WITH dated AS (
    SELECT customer_id, order_date,
           date_trunc('month', min(order_date) OVER (PARTITION BY customer_id))::DATE
               AS cohort_month
    FROM store_orders JOIN customers USING (customer_id)
    WHERE order_date IS NOT NULL
),
cohorts AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM dated GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, order_date)::INT AS months_since,
       count(DISTINCT customer_id) AS active_customers, count(*) AS orders, cohort_size,
       active_customers / cohort_size AS retention
FROM dated JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
"""

CUSTOMER_REORDER_GAPS = f"""
SELECT order_id, customer_id, row_number() OVER w AS order_no,
       lag(order_id) OVER w AS previous_order_id,
       (order_date - lag(order_date) OVER w)::INT AS days_since_previous,
       sum(net) OVER w AS net_to_date
FROM ({_ORDERS})
WINDOW w AS (PARTITION BY customer_id ORDER BY order_date, order_id)
"""

LINK_CUSTOMER_ACCOUNTS = """
WITH RECURSIVE contacts AS (
    SELECT customer_id,
           unnest(['e' || translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                                      'abcdefghijklmnopqrstuvwxyz'),
                   'p' || regexp_replace(phone, '[^0-9]', '', 'g')]) AS contact
    FROM customers
),
spokes AS (
    SELECT customer_id AS a, min(customer_id) OVER (PARTITION BY contact) AS b
    FROM contacts
    WHERE length(contact) > 1
),
links AS (FROM spokes UNION SELECT b, a FROM spokes),
reached (origin, customer_id) AS (
    SELECT customer_id, customer_id FROM customers
    UNION
    SELECT origin, b FROM reached JOIN links ON a = customer_id WHERE b > origin
),
grouped AS (SELECT customer_id, min(origin) AS group_id FROM reached GROUP BY ALL),
counted AS (SELECT customer_id, count(*) AS orders FROM store_orders GROUP BY ALL)
SELECT customer_id, group_id, count(*) OVER w AS group_size,
       coalesce(sum(orders) OVER w, 0)::BIGINT AS group_orders
FROM grouped LEFT JOIN counted USING (customer_id)
WINDOW w AS (PARTITION BY group_id)
"""
