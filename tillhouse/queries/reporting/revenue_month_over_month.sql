WITH sales AS (
    SELECT unnest([{grain: 'total', state: NULL}, {grain: 'state', state: customer_state}]) AS series,
           date_trunc('month', order_purchase_timestamp)::DATE AS month_start, payment_value
    FROM {{order_fact}} WHERE order_purchase_timestamp IS NOT NULL
),
months AS (
    SELECT generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH) FROM sales
),
grid AS (
    SELECT series, unnest((FROM months))::DATE AS month_start FROM (SELECT DISTINCT series FROM sales)
),
totals AS (
    SELECT series, month_start, ifnull(sum(payment_value), 0)::DOUBLE AS revenue
    FROM grid LEFT JOIN sales USING (series, month_start) GROUP BY ALL
)
SELECT series.grain AS grain, series.state AS customer_state, month_start, revenue,
    lag(revenue) OVER (PARTITION BY series ORDER BY month_start) AS previous_revenue,
    (revenue - previous_revenue) / nullif(previous_revenue, 0) AS growth
FROM totals
