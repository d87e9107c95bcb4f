WITH lines AS (SELECT *, category AS owner FROM {{delivered_lines}})
SELECT * RENAME (owner AS category) FROM {{monthly_performance}}
