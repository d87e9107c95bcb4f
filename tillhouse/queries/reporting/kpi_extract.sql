SELECT * EXCLUDE (freight_revenue) FROM {{daily_sales_kpis}}
