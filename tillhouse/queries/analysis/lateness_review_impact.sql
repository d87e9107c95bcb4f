SELECT order_delivered_customer_date::DATE - order_estimated_delivery_date::DATE AS days_late,
    count(*) AS orders, count(review_score) AS reviewed_orders,
    avg(review_score) AS average_review_score, avg((review_score >= 4)::INT) AS positive_review_rate
FROM {{order_fact}} WHERE order_status = 'delivered' GROUP BY ALL
