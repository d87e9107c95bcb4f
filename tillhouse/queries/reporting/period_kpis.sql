WITH daily AS {{daily_sales_kpis}},
periods(period, start_date, end_date) AS (
    SELECT 'all', min(order_date), max(order_date) FROM daily
    UNION ALL VALUES
        ('year', DATE '2024-01-01', DATE '2024-12-31'),
        ('week', DATE '2024-11-18', DATE '2024-11-24'),
        ('month', DATE '2023-02-01', DATE '2023-02-28')
)
SELECT period, start_date, end_date,
    ifnull(sum(d.orders), 0)::BIGINT AS orders,
    ifnull(sum(d.revenue::DECIMAL(18, 2)), 0)::DOUBLE AS revenue,
    ifnull(sum(d.revenue) / sum(d.orders), 0) AS average_order_value,
    sum(ifnull(on_time_delivery_rate, 0) * d.orders) / sum(d.orders) AS on_time_rate
FROM periods LEFT JOIN daily d ON order_date BETWEEN start_date AND end_date
GROUP BY ALL
