WITH used AS (
    SELECT drop_id, file_id FROM landed_files
    QUALIFY row_number() OVER (PARTITION BY drop_id, source_name ORDER BY landed_at DESC, file_id DESC) = 1
),
broken AS (
    SELECT drop_id, string_agg(source_name, ',' ORDER BY source_name) AS broken_sources
    FROM used JOIN {{file_contract_quarantine}} USING (file_id) WHERE verdict = 'quarantined' GROUP BY ALL
),
fields AS (FROM used JOIN {{landed_typed_values}} USING (file_id) WHERE declared_type IS NOT NULL AND record_number > 1),
silver AS (
    SELECT DISTINCT drop_id, source_name, map(list(name ORDER BY name), list(kept ORDER BY name)) AS r
    FROM fields GROUP BY drop_id, source_name, record_number
),
amounts AS (
    SELECT drop_id, r['order_id'] AS order_id, sum(r['price']::DECIMAL(18, 2)) AS price,
        sum(r['freight_value']::DECIMAL(18, 2)) AS freight, sum(r['payment_value']::DECIMAL(18, 2)) AS paid
    FROM silver GROUP BY ALL
),
fact AS (
    SELECT o.drop_id, o.r, c.r['customer_unique_id'] AS person, price, freight, paid
    FROM silver o
    LEFT JOIN (FROM silver WHERE source_name = 'customers') c
        ON c.drop_id = o.drop_id AND c.r['customer_id'] = o.r['customer_id']
    LEFT JOIN amounts a ON a.drop_id = o.drop_id AND a.order_id = o.r['order_id']
    WHERE o.source_name = 'shop_orders'
),
judged AS (
    SELECT drop_id, complete, missing_sources, count(r) AS f, sum(price) AS sold, sum(paid) AS taken,
        concat_ws(',',
            if(count(DISTINCT [r['order_id']]) < f, 'duplicate_order_rate', NULL),
            if(count(DISTINCT r) <> f, 'fact_matches_orders', NULL),
            if((f - count(person)) * 1000 > f, 'missing_customer_rate', NULL),
            if(min(least(price, freight, paid)) < 0, 'negative_amount_rate', NULL),
            if(f = 0, 'source_order_count', NULL)) AS failed
    FROM {{source_set_check}} LEFT JOIN fact USING (drop_id) GROUP BY drop_id, complete, missing_sources
)
SELECT drop_id,
    CASE WHEN NOT complete THEN 'incomplete' WHEN broken_sources IS NOT NULL THEN 'quarantined'
         WHEN failed <> '' THEN 'failed' ELSE 'published' END AS verdict,
    coalesce(nullif(missing_sources, ''), broken_sources, failed) AS reasons,
    if(verdict IN ('failed', 'published'), ifnull(rejected, 0), NULL) AS rejected_values,
    if(verdict = 'published', f, 0) AS fact_rows,
    if(verdict = 'published', ifnull(sold, 0), 0)::DOUBLE AS item_revenue,
    if(verdict = 'published', ifnull(taken, 0), 0)::DOUBLE AS payment_value
FROM judged
LEFT JOIN broken USING (drop_id)
LEFT JOIN (SELECT drop_id, count(text) - count(kept) AS rejected FROM fields GROUP BY ALL) USING (drop_id)
