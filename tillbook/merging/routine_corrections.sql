-- 1. Fill in missing discounts, and purge the rejected orders if no line names them
UPDATE order_items SET discount = 0 WHERE discount IS NULL;
DELETE FROM store_orders WHERE order_status = 3;

-- 2. Purge the rejected orders together with their lines
DELETE FROM order_items
WHERE order_id IN (SELECT order_id FROM store_orders WHERE order_status = 3);
DELETE FROM store_orders WHERE order_status = 3;

-- 3. Forget the customers who have no order
DELETE FROM customers
WHERE NOT EXISTS (
    SELECT 1 FROM (SELECT DISTINCT customer_id FROM store_orders) AS buyers
    WHERE buyers.customer_id = customers.customer_id);

-- 4. Give lines without a price that of the catalogue
UPDATE order_items
SET list_price = (
    SELECT max(list_price) FROM products WHERE products.product_id = order_items.product_id)
WHERE list_price IS NULL
  AND product_id IN (SELECT product_id FROM products WHERE list_price IS NOT NULL);
