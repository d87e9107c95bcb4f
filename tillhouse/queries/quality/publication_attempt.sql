-- The gate's verdict on the orders, and the size of the fact that they give.
SELECT min(status) AS status,
    ifnull(string_agg(name, ',' ORDER BY name) FILTER (status = 'FAIL'), '') AS failed_checks,
    (SELECT count(*) FROM {{order_fact}}) AS candidate_rows,
    (SELECT sum(payment_value) FROM {{order_fact}})::DOUBLE AS revenue
FROM {{quality_report}}
