WITH lines AS (SELECT *, seller_id AS owner FROM {{delivered_lines}})
SELECT * RENAME (owner AS seller_id) FROM {{monthly_performance}}
