SELECT seller_id, count(*) AS shipments,
    avg((order_delivered_carrier_date > deadline)::INT) AS late_handover_rate,
    avg(delivered_on_time) AS on_time_delivery_rate,
    median(delivery_days::DOUBLE) AS median_delivery_days
FROM (SELECT seller_id, order_id, min(shipping_limit_date) AS deadline FROM order_items GROUP BY ALL)
JOIN (SELECT DISTINCT * FROM {{timed_orders}}) USING (order_id)
WHERE seller_id IS NOT NULL GROUP BY ALL
