WITH fact_orders AS {{fact_orders}}, customer_rfm AS {{customer_rfm}},
    distinct_items AS (SELECT DISTINCT * FROM order_items),
    distinct_products AS (SELECT DISTINCT * FROM products)
FROM (
    WITH order_items AS (FROM distinct_items), products AS (FROM distinct_products)
    FROM {{category_spend_by_segment}}
)
