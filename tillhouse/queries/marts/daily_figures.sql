-- The daily mart over the table `fact`. Going through a decimal makes ties round away from zero.
WITH days AS (
    SELECT order_purchase_timestamp::DATE AS order_date, count(*) AS orders,
           count(DISTINCT customer_unique_id) AS customers,
           sum(payment_value::DECIMAL(18, 2)) AS paid,
           sum(freight_value::DECIMAL(18, 2)) AS freight,
           sum(item_revenue::DECIMAL(18, 2)) AS goods,
           avg(delivered_on_time) AS on_time, avg(delivery_days) AS days, avg(review_score) AS score
    FROM fact WHERE order_status = 'delivered' GROUP BY ALL
)
SELECT order_date, orders, customers, paid::DOUBLE AS revenue,
    round((paid / orders)::DECIMAL(28, 10), 2)::DOUBLE AS average_order_value,
    freight::DOUBLE AS freight_revenue,
    round((freight / nullif(goods + freight, 0))::DECIMAL(28, 13), 4)::DOUBLE AS freight_share,
    round(on_time::DECIMAL(28, 13), 4)::DOUBLE AS on_time_delivery_rate,
    round(days::DECIMAL(28, 10), 2)::DOUBLE AS average_delivery_days,
    round(score::DECIMAL(28, 10), 2)::DOUBLE AS average_review_score
FROM days
