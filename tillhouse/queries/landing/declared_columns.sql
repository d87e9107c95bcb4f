-- The columns of the eight sources, with their types as Spark names them.
SELECT table_name AS source_name, column_name AS name,
    CASE WHEN data_type = 'VARCHAR' THEN 'string' WHEN data_type = 'INTEGER' THEN 'int'
         WHEN data_type LIKE 'TIMESTAMP%' THEN 'timestamp' ELSE lower(data_type) END AS declared_type
FROM information_schema.columns WHERE table_name IN {{expected_sources}}
