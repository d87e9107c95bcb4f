WITH purchases AS (
    SELECT *, count(DISTINCT order_id)
        OVER (PARTITION BY customer_state, customer_city, customer_unique_id) AS orders_there
    FROM {{order_fact}}
)
SELECT customer_state, customer_city,
    count(DISTINCT order_id) AS orders, count(DISTINCT customer_unique_id) AS customers,
    count(DISTINCT customer_unique_id) FILTER (orders_there > 1) AS repeat_customers,
    sum(payment_value)::DOUBLE AS revenue,
    revenue / nullif(sum(sum(payment_value)) OVER (PARTITION BY customer_state), 0) AS state_share,
    rank() OVER (PARTITION BY customer_state ORDER BY sum(payment_value) DESC) AS state_rank,
    avg(delivered_on_time) AS on_time_delivery_rate
FROM purchases GROUP BY customer_state, customer_city
