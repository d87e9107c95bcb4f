WITH columns AS (
    SELECT source_name, file_id, landed_at, name AS column_name, count(text) AS filled,
        CASE filled
            WHEN 0 THEN 'empty'
            WHEN count(*) FILTER (regexp_full_match(text, '-?\d{1,18}')) THEN 'bigint'
            WHEN count(*) FILTER (regexp_full_match(text, '-?\d+(\.\d+)?')) THEN 'double'
            WHEN count(time) THEN 'timestamp'
            ELSE 'string'
        END AS inferred_type
    FROM {{landed_values}} GROUP BY source_name, file_id, landed_at, name
)
SELECT source_name, column_name, inferred_type, count(*) AS files,
    sum(filled)::BIGINT AS filled_values, min(landed_at) AS first_landed_at
FROM columns GROUP BY ALL
