WITH drops AS (
    SELECT drop_id, count(*) AS files, count(*) FILTER (NOT expected) AS unexpected_files,
        count(*) FILTER (expected) - count(DISTINCT source_name) FILTER (expected) AS resent_files,
        list(source_name) AS sent, max(landed_at) AS last_landed_at
    FROM (SELECT *, source_name IN {{expected_sources}} AS expected FROM landed_files)
    GROUP BY drop_id
)
SELECT drop_id, files, unexpected_files, resent_files,
    ifnull(string_agg(source_name, ',' ORDER BY source_name), '') AS missing_sources,
    count(source_name) = 0 AS complete, last_landed_at
FROM drops LEFT JOIN {{expected_sources}} ON NOT list_contains(sent, source_name)
GROUP BY ALL
