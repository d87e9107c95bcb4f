SELECT DISTINCT * FROM shop_orders ANTI JOIN order_changes USING (order_id)
UNION ALL
SELECT * EXCLUDE (change_id, change_type, changed_at, arrived_at)
FROM {{last_changes}} WHERE change_type <> 'delete'
