WITH cells AS (
    SELECT *, {month_start: date_trunc('month', order_purchase_timestamp)::DATE} AS cell
    FROM {{order_fact}}
)
FROM {{cell_measures}}
