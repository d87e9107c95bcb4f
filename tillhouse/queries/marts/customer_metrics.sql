WITH delivered AS (FROM {{order_fact}} WHERE order_status = 'delivered')
SELECT customer_unique_id,
    (SELECT max(order_purchase_timestamp)::DATE FROM delivered) - max(order_purchase_timestamp)::DATE
        AS recency_days,
    count(DISTINCT order_id) AS frequency,
    sum(payment_value)::DOUBLE AS monetary_value
FROM delivered WHERE customer_unique_id IS NOT NULL GROUP BY customer_unique_id
