-- Growth, lateness and poor reviews of the table `lines`, by its column `owner` and month.
WITH months AS (
    SELECT owner, month_start, count(*) AS orders, sum(price)::DOUBLE AS item_revenue,
           avg(1 - delivered_on_time) AS late_rate, avg((review_score <= 2)::INT) AS poor_review_rate
    FROM (SELECT owner, month_start, order_row, order_id, delivered_on_time,
                 ifnull(sum(price), 0) AS price
          FROM lines GROUP BY ALL)
    LEFT JOIN {{review_rollup}} USING (order_id)
    GROUP BY ALL
)
SELECT m.owner, m.month_start, m.orders, m.item_revenue,
    (m.item_revenue - p.item_revenue) / nullif(p.item_revenue, 0) AS growth,
    m.late_rate, m.poor_review_rate
FROM months m
LEFT JOIN months p
    ON p.owner IS NOT DISTINCT FROM m.owner AND p.month_start + INTERVAL 1 MONTH = m.month_start
