-- Each order's change with the highest log position.
SELECT DISTINCT * FROM order_changes QUALIFY change_id = max(change_id) OVER (PARTITION BY order_id)
