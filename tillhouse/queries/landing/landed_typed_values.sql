-- The fields of the eight sources' files, each with the text that its declared type has `kept`.
SELECT *, if(CASE declared_type
        WHEN 'int' THEN regexp_full_match(text, '-?\d{1,9}')
        WHEN 'decimal(18,2)' THEN regexp_full_match(text, '-?\d{1,16}(\.\d\d?)?')
        WHEN 'timestamp' THEN time IS NOT NULL
        ELSE true END, text, NULL) AS kept
FROM {{landed_values}} LEFT JOIN {{declared_columns}} USING (source_name, name)
WHERE source_name IN {{expected_sources}} AND name <> ''
