WITH cells AS (
    SELECT *, unnest([
        {grain: 'state_status', customer_state: customer_state, order_status: order_status},
        {grain: 'state', customer_state: customer_state, order_status: NULL},
        {grain: 'status', customer_state: NULL, order_status: order_status},
        {grain: 'total', customer_state: NULL, order_status: NULL}]) AS cell
    FROM {{order_fact}} WHERE purchase_year = 2024
)
FROM {{cell_measures}}
