SELECT table_name, ifnull(sum(versions), 0)::BIGINT AS distinct_rows,
    ifnull(sum(row_count - versions), 0)::BIGINT AS exact_repeats,
    ifnull(sum(versions) FILTER (null_key), 0)::BIGINT AS null_key_rows,
    count(*) FILTER (versions > 1 AND NOT null_key) AS duplicate_keys,
    duplicate_keys / greatest(distinct_rows, 1) AS duplicate_rate,
    if(null_key_rows = 0 AND duplicate_keys = 0, 'PASS', 'FAIL') AS status
FROM unnest(['shop_orders', 'order_items', 'payments', 'customers', 'products', 'reviews'])
    AS contracted(table_name)
LEFT JOIN {{key_versions}} USING (table_name)
GROUP BY table_name
