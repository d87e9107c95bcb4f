SELECT 'shop_orders' AS child_table, 'customer_id' AS column_name, customer_id AS missing_value,
       count(DISTINCT t) AS child_rows
FROM shop_orders t ANTI JOIN customers USING (customer_id)
GROUP BY customer_id HAVING customer_id IS NOT NULL
UNION ALL
SELECT 'order_items', 'order_id', order_id, count(DISTINCT t)
FROM order_items t ANTI JOIN shop_orders USING (order_id) GROUP BY order_id
UNION ALL
SELECT 'payments', 'order_id', order_id, count(DISTINCT t)
FROM payments t ANTI JOIN shop_orders USING (order_id) GROUP BY order_id
UNION ALL
SELECT 'reviews', 'order_id', order_id, count(DISTINCT t)
FROM reviews t ANTI JOIN shop_orders USING (order_id) GROUP BY order_id HAVING order_id IS NOT NULL
UNION ALL
SELECT 'order_items', 'product_id', product_id, count(DISTINCT t)
FROM order_items t ANTI JOIN products USING (product_id)
GROUP BY product_id HAVING product_id IS NOT NULL
UNION ALL
SELECT 'order_items', 'seller_id', seller_id, count(DISTINCT t)
FROM order_items t ANTI JOIN sellers USING (seller_id) GROUP BY seller_id HAVING seller_id IS NOT NULL
UNION ALL
SELECT 'products', 'product_category_name', product_category_name, count(DISTINCT t)
FROM products t ANTI JOIN category_translation USING (product_category_name)
GROUP BY product_category_name HAVING product_category_name IS NOT NULL
