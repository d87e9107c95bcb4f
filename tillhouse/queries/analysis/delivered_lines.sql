-- Each distinct item with every distinct, dated, delivered order row of its order.
SELECT i.seller_id, i.price, o AS order_row, o.order_id, o.purchase_year, o.delivered_on_time,
    date_trunc('month', o.order_date)::DATE AS month_start,
    coalesce(product_category_name_english, product_category_name, 'unknown') AS category
FROM (SELECT DISTINCT * FROM order_items) i
JOIN (SELECT DISTINCT * FROM {{timed_orders}}) o ON o.order_id = i.order_id
LEFT JOIN (SELECT product_id, min(product_category_name) AS product_category_name
           FROM products GROUP BY product_id) USING (product_id)
LEFT JOIN category_translation USING (product_category_name)
WHERE o.order_status = 'delivered' AND o.order_date IS NOT NULL
