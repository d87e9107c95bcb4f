SELECT partition_label,
    CASE WHEN stored_rows = 0 THEN 'pending' WHEN current_rows = 0 THEN 'vanished' ELSE 'processed' END
        AS status,
    current_rows
FROM {{stale_partitions}} WHERE partition_label IS NOT NULL
