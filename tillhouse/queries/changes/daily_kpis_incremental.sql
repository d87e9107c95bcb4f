WITH fact AS {{current_fact}}
SELECT *, EXISTS (FROM {{touched_dates}} WHERE day IS NOT DISTINCT FROM order_date) AS restated
FROM {{daily_figures}}
