WITH filled AS (
    SELECT 'shop_orders' AS table_name, count(*) AS row_count,
           count(COLUMNS(['order_id', 'customer_id', 'order_status', 'order_purchase_timestamp']))
    FROM shop_orders
    UNION ALL BY NAME
    SELECT 'order_items' AS table_name, count(*) AS row_count,
           count(COLUMNS(* EXCLUDE (shipping_limit_date))) FROM order_items
    UNION ALL BY NAME
    SELECT 'payments' AS table_name, count(*) AS row_count,
           count(COLUMNS(* EXCLUDE (payment_installments))) FROM payments
    UNION ALL BY NAME
    SELECT 'customers' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM customers
    UNION ALL BY NAME
    SELECT 'products' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM products
    UNION ALL BY NAME
    SELECT 'reviews' AS table_name, count(*) AS row_count,
           count(COLUMNS(['review_id', 'order_id', 'review_score'])) FROM reviews
)
SELECT table_name, column_name, true AS present,
    CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
        ELSE lower(split_part(data_type, ' ', 1)) END AS data_type,
    row_count, row_count - filled_rows AS null_count,
    null_count / greatest(row_count, 1) AS null_rate, if(null_count = 0, 'PASS', 'FAIL') AS status
FROM (UNPIVOT filled ON COLUMNS(* EXCLUDE (table_name, row_count))
      INTO NAME column_name VALUE filled_rows)
JOIN information_schema.columns USING (table_name, column_name)
