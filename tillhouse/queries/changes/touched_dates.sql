-- The purchase dates that changed orders have before or after the feed.
SELECT DISTINCT order_purchase_timestamp::DATE AS day
FROM (FROM shop_orders UNION ALL FROM {{orders_change_merge}}) SEMI JOIN order_changes USING (order_id)
