-- The business measures of the table `cells` for each value of its struct column `cell`.
SELECT cell.*, * EXCLUDE (cell) FROM (
    SELECT cell, sum(payment_value)::DOUBLE AS revenue,
        count(DISTINCT order_id) AS orders, count(DISTINCT customer_unique_id) AS customers,
        revenue / orders AS average_order_value,
        revenue / nullif(customers, 0) AS revenue_per_customer,
        sum(freight_value) / nullif(sum(item_revenue) + sum(freight_value), 0) AS freight_share,
        avg(delivered_on_time) AS on_time_delivery_rate,
        avg(review_score) AS average_review_score,
        count(*) FILTER (review_score >= 4) / nullif(count(review_score), 0) AS positive_review_rate
    FROM cells GROUP BY cell
)
