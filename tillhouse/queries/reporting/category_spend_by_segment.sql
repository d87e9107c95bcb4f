-- An analyst's question over silver and gold views: what does each customer segment buy?
SELECT rfm.segment,
    coalesce(names.product_category_name_english, products.product_category_name, 'unknown')
        AS category,
    count(DISTINCT fact.order_id) AS orders,
    CAST(sum(items.price) AS DOUBLE) AS item_revenue
FROM fact_orders AS fact
JOIN customer_rfm AS rfm ON rfm.customer_unique_id = fact.customer_unique_id
JOIN order_items AS items ON items.order_id = fact.order_id
LEFT JOIN products ON products.product_id = items.product_id
LEFT JOIN category_translation AS names
    ON names.product_category_name = products.product_category_name
WHERE fact.order_status = 'delivered'
GROUP BY ALL
