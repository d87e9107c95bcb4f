-- For each key of each table: its raw rows and its distinct rows.
SELECT 'shop_orders' AS table_name, order_id AS key_id, NULL::INT AS key_number,
       order_id IS NULL AS null_key, count(*) AS row_count, count(DISTINCT t) AS versions
FROM shop_orders t GROUP BY order_id
UNION ALL
SELECT 'order_items', order_id, order_item_id, order_id IS NULL OR order_item_id IS NULL,
       count(*), count(DISTINCT t)
FROM order_items t GROUP BY order_id, order_item_id
UNION ALL
SELECT 'payments', order_id, payment_sequential, order_id IS NULL OR payment_sequential IS NULL,
       count(*), count(DISTINCT t)
FROM payments t GROUP BY order_id, payment_sequential
UNION ALL
SELECT 'customers', customer_id, NULL, customer_id IS NULL, count(*), count(DISTINCT t)
FROM customers t GROUP BY customer_id
UNION ALL
SELECT 'products', product_id, NULL, product_id IS NULL, count(*), count(DISTINCT t)
FROM products t GROUP BY product_id
UNION ALL
SELECT 'reviews', review_id, NULL, review_id IS NULL, count(*), count(DISTINCT t)
FROM reviews t GROUP BY review_id
UNION ALL
SELECT 'sellers', seller_id, NULL, seller_id IS NULL, count(*), count(DISTINCT t)
FROM sellers t GROUP BY seller_id
