WITH seen AS (
    SELECT source_name, name, count(kept) AS filled, count(text) - filled AS rejected,
        CASE filled
            WHEN 0 THEN 'string'
            WHEN count(*) FILTER (regexp_full_match(text, '-?\d{1,18}')) THEN 'bigint'
            WHEN count(*) FILTER (regexp_full_match(text, '-?\d+(\.\d+)?')) THEN 'double'
            WHEN count(time) THEN 'timestamp'
            ELSE 'string'
        END AS inferred_type,
        sum(try_cast(kept AS DOUBLE)) AS summed
    FROM {{landed_typed_values}} GROUP BY source_name, name
),
sizes AS (SELECT source_name, count(*) AS records FROM {{landed_records}} WHERE record_number > 1 GROUP BY ALL)
SELECT source_name, name AS column_name, declared_type IS NOT NULL AS declared,
    ifnull(declared_type, inferred_type) AS data_type, ifnull(records, 0) AS row_count,
    ifnull(filled, 0) AS filled_values, ifnull(rejected, 0) AS rejected_values,
    if(data_type IN ('string', 'timestamp'), NULL, summed) AS total
FROM {{declared_columns}} FULL JOIN seen USING (source_name, name) LEFT JOIN sizes USING (source_name)
