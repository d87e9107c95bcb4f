WITH merged AS {{orders_change_merge}},
runs AS (
    SELECT 1 AS run_number, * FROM {{publication_attempt}}
    UNION ALL
    SELECT 2, * FROM (WITH shop_orders AS (FROM merged) FROM {{publication_attempt}})
)
SELECT run_number, status, failed_checks, candidate_rows,
    ifnull(arg_max(candidate_rows, run_number) FILTER (status = 'PASS') OVER so_far, 0) AS gold_rows,
    ifnull(arg_max(revenue, run_number) FILTER (status = 'PASS') OVER so_far, 0) AS gold_revenue
FROM runs WINDOW so_far AS (ORDER BY run_number)
