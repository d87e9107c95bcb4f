WITH judged AS (
    SELECT 'shop_orders' AS table_name, order_id, NULL::INT AS line_number, true AS keyed,
        customer_id IS NULL OR order_status IS NULL OR order_purchase_timestamp IS NULL AS missing,
        order_status NOT IN {{allowed_statuses}} AS unknown_status, false AS negative
    FROM (SELECT DISTINCT * FROM shop_orders)
    UNION ALL
    SELECT 'order_items', order_id, order_item_id, order_item_id IS NOT NULL,
        order_item_id IS NULL OR product_id IS NULL OR seller_id IS NULL OR price IS NULL
            OR freight_value IS NULL,
        false, price < 0 OR freight_value < 0
    FROM (SELECT DISTINCT * FROM order_items)
    UNION ALL
    SELECT 'payments', order_id, payment_sequential, payment_sequential IS NOT NULL,
        payment_sequential IS NULL OR payment_type IS NULL OR payment_value IS NULL,
        false, payment_value < 0
    FROM (SELECT DISTINCT * FROM payments)
)
SELECT table_name, order_id, line_number, concat_ws(',',
    if(missing, 'missing_value', NULL),
    if(keyed AND count(*) OVER (PARTITION BY table_name, order_id, line_number) > 1,
       'duplicate_key', NULL),
    if(unknown_status, 'bad_status', NULL),
    if(negative, 'negative_amount', NULL)) AS reasons
FROM judged QUALIFY reasons <> ''
