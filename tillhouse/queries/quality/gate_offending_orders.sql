SELECT order_id, customer_unique_id, customer_city, item_revenue::DOUBLE AS item_revenue,
    freight_value::DOUBLE AS freight_value, payment_value::DOUBLE AS payment_value,
    count(*) OVER (PARTITION BY order_id) > 1 AS duplicate_order,
    least(item_revenue, freight_value, payment_value) < 0 AS negative_amount,
    customer_unique_id IS NULL AS missing_customer
FROM {{current_fact}}
QUALIFY duplicate_order OR negative_amount OR missing_customer
