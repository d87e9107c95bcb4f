SELECT * EXCLUDE (null_key), versions > 1 AS conflicting
FROM {{key_versions}} WHERE row_count > 1 AND NOT null_key
