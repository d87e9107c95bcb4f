WITH cleaned AS {{clean_exposures}},
states AS (
    SELECT customer_state, avg(converted) FILTER (variant = 'control') AS p, least(p + 0.015, 1) AS q,
           count(*) AS seen, (SELECT count(DISTINCT exposed_at::DATE) FROM cleaned) AS days
    FROM cleaned GROUP BY customer_state
)
SELECT customer_state, p AS baseline_rate,
    ceil(pow(1.959963984540054 + 0.841621233572914, 2) * (p * (1 - p) + q * (1 - q))
         / pow(0.015, 2))::BIGINT AS users_per_arm,
    seen / days AS daily_exposures, ceil(2 * users_per_arm * days / seen)::BIGINT AS days_needed
FROM states WHERE p IS NOT NULL
