SELECT date_trunc('month', order_purchase_timestamp)::DATE AS month_start,
    ifnull(state, 'unknown') AS seller_state,
    coalesce(product_category_name_english, product_category_name, 'unknown') AS category,
    ifnull(scored.segment, 'unknown') AS segment,
    count(*) AS item_rows, count(DISTINCT order_id) AS orders, count(DISTINCT customer_unique_id) AS customers,
    ifnull(sum(i.price), 0)::DOUBLE AS item_revenue, ifnull(sum(i.freight_value), 0)::DOUBLE AS freight_value
FROM {{order_fact}}
JOIN (SELECT DISTINCT * FROM order_items) i USING (order_id)
LEFT JOIN (SELECT seller_id, min(seller_state) AS state FROM sellers GROUP BY ALL) USING (seller_id)
LEFT JOIN (SELECT product_id, min(product_category_name) AS product_category_name FROM products GROUP BY product_id)
    USING (product_id)
LEFT JOIN category_translation USING (product_category_name)
LEFT JOIN {{customer_rfm}} scored USING (customer_unique_id)
GROUP BY 1, 2, 3, 4
