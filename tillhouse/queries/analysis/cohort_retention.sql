WITH purchases AS (
    SELECT customer_unique_id, payment_value, order_purchase_timestamp::DATE AS day,
           date_trunc('month', min(day) OVER (PARTITION BY customer_unique_id))::DATE AS cohort
    FROM {{order_fact}}
    WHERE order_status = 'delivered' AND customer_unique_id IS NOT NULL AND day IS NOT NULL
),
sizes AS (SELECT cohort, count(DISTINCT customer_unique_id) AS size FROM purchases GROUP BY ALL)
SELECT cohort, date_diff('month', cohort, day) AS months_later,
    count(DISTINCT customer_unique_id) AS customers, sum(payment_value)::DOUBLE AS revenue,
    customers / size AS retention
FROM purchases JOIN sizes USING (cohort) GROUP BY cohort, months_later, size
