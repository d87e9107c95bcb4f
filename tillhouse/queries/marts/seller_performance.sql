WITH lines AS (SELECT DISTINCT * FROM order_items),
sales AS (
    SELECT seller_id, count(DISTINCT order_id) AS orders,
           sum(price)::DOUBLE AS item_revenue, sum(freight_value)::DOUBLE AS freight_value
    FROM lines GROUP BY ALL
),
ratings AS (
    SELECT seller_id AS rated, round(avg(review_score)::DECIMAL(28, 10), 2)::DOUBLE AS score
    FROM (SELECT DISTINCT seller_id, order_id FROM lines) JOIN {{review_rollup}} USING (order_id)
    GROUP BY ALL
)
SELECT seller_id, seller_city, seller_state, orders, item_revenue, freight_value,
       score AS average_review_score
FROM sales
LEFT JOIN (SELECT DISTINCT * FROM sellers) USING (seller_id)
LEFT JOIN ratings ON rated IS NOT DISTINCT FROM sales.seller_id
