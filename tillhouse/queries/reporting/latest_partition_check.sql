SELECT strftime(order_purchase_timestamp, '%Y-%m') AS partition_label, order_status,
    count(*) AS fact_rows, count(DISTINCT order_id) AS orders,
    count(*) - count(customer_unique_id) AS missing_customers,
    sum(payment_value)::DOUBLE AS revenue,
    min(order_purchase_timestamp) AS first_purchase, max(order_purchase_timestamp) AS last_purchase
FROM {{order_fact}}
GROUP BY partition_label, order_status
QUALIFY partition_label = max(partition_label) OVER ()
