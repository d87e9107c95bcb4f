-- The order fact with the change feed merged into the orders.
WITH merged AS {{orders_change_merge}}
FROM (WITH shop_orders AS (FROM merged) FROM {{order_fact}})
