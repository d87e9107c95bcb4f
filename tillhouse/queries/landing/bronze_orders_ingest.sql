SELECT file_id,
    max(text) FILTER (name = 'order_id') AS order_id,
    max(text) FILTER (name = 'customer_id') AS customer_id,
    max(text) FILTER (name = 'order_status') AS order_status,
    max(time) FILTER (name = 'order_purchase_timestamp') AS order_purchase_timestamp,
    max(time) FILTER (name = 'order_approved_at') AS order_approved_at,
    max(time) FILTER (name = 'order_delivered_carrier_date') AS order_delivered_carrier_date,
    max(time) FILTER (name = 'order_delivered_customer_date') AS order_delivered_customer_date,
    max(time) FILTER (name = 'order_estimated_delivery_date') AS order_estimated_delivery_date,
    count(text) FILTER (time IS NULL AND name IN (
        'order_purchase_timestamp', 'order_approved_at', 'order_delivered_carrier_date',
        'order_delivered_customer_date', 'order_estimated_delivery_date')) AS bad_timestamps,
    malformed
FROM {{landed_values}}
WHERE source_name = 'shop_orders' AND record_number > 1
GROUP BY file_id, record_number, malformed
