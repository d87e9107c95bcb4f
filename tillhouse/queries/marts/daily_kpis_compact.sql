WITH fact AS {{fact_orders_compact}}
SELECT * EXCLUDE (freight_revenue, freight_share) FROM {{daily_figures}}
