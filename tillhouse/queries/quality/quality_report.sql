WITH fact AS {{order_fact}},
tally AS (
    SELECT (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders)) AS n, count(*) AS f,
        (SELECT count(*) FROM (SELECT order_id FROM fact GROUP BY ALL HAVING count(*) > 1))
            / greatest(f, 1) AS repeated,
        count(*) FILTER (least(item_revenue, freight_value, payment_value) < 0)
            / greatest(f, 1) AS negative,
        (f - count(customer_unique_id)) / greatest(f, 1) AS nameless
    FROM fact
),
checks(name, passed, value, expectation) AS (
    SELECT 'source_order_count', n >= 1, n::DOUBLE, '>= 1' FROM tally UNION ALL
    SELECT 'fact_matches_orders', f = n, f, '== ' || n FROM tally UNION ALL
    SELECT 'duplicate_order_rate', repeated = 0, repeated, '<= 0.0' FROM tally UNION ALL
    SELECT 'negative_amount_rate', negative = 0, negative, '<= 0.0' FROM tally UNION ALL
    SELECT 'missing_customer_rate', nameless <= 0.001, nameless, '<= 0.001' FROM tally
)
SELECT name, if(passed, 'PASS', 'FAIL') AS status, round_even(value, 6) AS observed, expectation,
    if(bool_and(passed) OVER (), 'PASS', 'FAIL') AS report_status
FROM checks
