WITH contracts(source_name, required) AS (VALUES
    ('shop_orders', ['order_id', 'customer_id', 'order_status', 'order_purchase_timestamp']),
    ('order_items', ['order_id', 'order_item_id', 'product_id', 'seller_id', 'price', 'freight_value']),
    ('payments', ['order_id', 'payment_sequential', 'payment_type', 'payment_value']),
    ('customers', ['customer_id', 'customer_unique_id', 'customer_city', 'customer_state']),
    ('products', ['product_id', 'product_category_name']),
    ('reviews', ['review_id', 'order_id', 'review_score'])
),
first_lines AS (
    SELECT file_id, source_name, ifnull([
        line FOR line IN regexp_split_to_array(regexp_replace(csv_text, '^\x{FEFF}', ''), '\r?\n')
        IF line <> ''][1], '') AS first_line
    FROM landed_files
),
headers AS (
    SELECT *, [lower(trim(regexp_replace(field, '^"(.*)"$', '\1'), ' '))
               FOR field IN string_split(first_line, ',')] AS names
    FROM first_lines JOIN contracts USING (source_name)
)
SELECT file_id, source_name,
    ifnull(array_to_string(list_sort([n FOR n IN required IF NOT list_contains(names, n)]), ','), '')
        AS missing_columns,
    ifnull(array_to_string(list_sort(list_distinct(
        [n FOR n IN names IF n <> '' AND list_histogram(names)[n] > 1])), ','), '')
        AS repeated_columns,
    if(missing_columns || repeated_columns = '', 'accepted', 'quarantined') AS verdict
FROM headers
