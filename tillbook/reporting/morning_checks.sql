-- What head office looks at before the stores open. Use it as a model for scripts of your own.

-- 1. Unshipped orders per store, with the oldest promise among them
WITH waiting AS (
    SELECT store_id, count(*) AS unshipped, min(required_date) AS oldest_promise
    FROM store_orders
    WHERE shipped_date IS NULL
    GROUP BY store_id
)
SELECT store_id, store_name, unshipped, oldest_promise
FROM waiting JOIN stores USING (store_id)
ORDER BY unshipped DESC, store_id;

-- 2. Products that cannot be sold because they have no price
SELECT product_id, product_name, brand_name, category_name
FROM products
LEFT JOIN brands USING (brand_id)
LEFT JOIN categories USING (category_id)
WHERE list_price IS NULL
ORDER BY product_id;

-- 3. Stock levels below zero, which call for a recount
SELECT store_id, product_id, quantity
FROM stocks
WHERE quantity < 0
ORDER BY quantity, store_id, product_id;

-- 4. Products that were given away at a discount of 100% or more
SELECT product_id, count(*) AS lines, sum(quantity * list_price) AS value_given
FROM order_items
WHERE discount >= 1
GROUP BY product_id
ORDER BY value_given DESC, product_id;

-- 5. Unshipped orders whose seller has left
SELECT order_id, staff_id, required_date
FROM store_orders
WHERE shipped_date IS NULL AND staff_id IN (SELECT staff_id FROM staffs WHERE NOT active)
ORDER BY required_date NULLS LAST, order_id;

-- 6. Customers per state who can be reached neither by phone nor by email
SELECT state, count(*) AS customers
FROM customers
WHERE phone IS NULL AND email IS NULL
GROUP BY state
ORDER BY customers DESC, state;
