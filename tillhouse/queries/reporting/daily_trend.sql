SELECT order_date, revenue, average_review_score, average_delivery_days
FROM {{daily_sales_kpis}} WHERE order_date IS NOT NULL ORDER BY ALL
