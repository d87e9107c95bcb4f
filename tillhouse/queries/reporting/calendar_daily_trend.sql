WITH bought AS (
    SELECT order_purchase_timestamp::DATE AS order_date, count(DISTINCT order_id) AS placed,
           sum(payment_value)::DOUBLE AS paid
    FROM {{order_fact}} GROUP BY ALL
),
calendar AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS order_date
    FROM bought
)
SELECT order_date AS calendar_date, ifnull(placed, 0) AS all_orders, ifnull(paid, 0) AS all_revenue,
    ifnull(orders, 0) AS delivered_orders, ifnull(revenue, 0) AS delivered_revenue,
    average_review_score, average_delivery_days
FROM calendar LEFT JOIN bought USING (order_date) LEFT JOIN {{daily_sales_kpis}} USING (order_date)
