SELECT source_name, count(landed_at) AS files, max(landed_at) AS newest_landed_at,
    (epoch(TIMESTAMP '2025-02-01') - epoch(newest_landed_at)) / 3600 AS age_hours,
    if(age_hours <= 720, 'PASS', 'FAIL') AS status
FROM {{expected_sources}}
LEFT JOIN (FROM landed_files WHERE landed_at <= TIMESTAMP '2025-02-01') USING (source_name)
GROUP BY source_name
