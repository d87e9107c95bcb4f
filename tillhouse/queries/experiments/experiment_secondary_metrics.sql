WITH units AS (
    SELECT experiment_name, customer_unique_id, min(variant) AS arm, min(exposed_at) AS since
    FROM {{clean_exposures}} WHERE customer_unique_id IS NOT NULL
    GROUP BY ALL HAVING count(DISTINCT variant) = 1
),
outcomes AS (
    SELECT experiment_name, arm, count(DISTINCT order_id)::DOUBLE AS orders,
        ifnull(sum(payment_value), 0)::DOUBLE AS revenue,
        (count(DISTINCT order_id) FILTER (delivered_on_time = 0))::DOUBLE AS late_orders
    FROM units u LEFT JOIN {{order_fact}} f ON f.customer_unique_id = u.customer_unique_id
        AND order_purchase_timestamp >= since AND order_purchase_timestamp < since + INTERVAL 720 HOURS
    GROUP BY experiment_name, u.customer_unique_id, arm
),
moments AS (
    SELECT experiment_name, metric,
        count(*) FILTER (arm = 'control') AS control_customers,
        count(*) FILTER (arm = 'treatment') AS treatment_customers,
        avg(value) FILTER (arm = 'control') AS control_mean,
        avg(value) FILTER (arm = 'treatment') AS treatment_mean,
        (treatment_mean - control_mean) / nullif(sqrt(
            var_samp(value) FILTER (arm = 'control') / control_customers
            + var_samp(value) FILTER (arm = 'treatment') / treatment_customers), 0) AS z
    FROM (SELECT DISTINCT experiment_name, unnest(['orders', 'revenue', 'late_orders']) AS metric
          FROM {{clean_exposures}})
    LEFT JOIN (UNPIVOT outcomes ON orders, revenue, late_orders INTO NAME metric VALUE value)
        USING (experiment_name, metric)
    GROUP BY experiment_name, metric
),
tested AS (
    SELECT *, {{normal_tails}} AS tails, if(tails < 1e-12, 0, tails) AS p_value,
        count(z) OVER (PARTITION BY experiment_name ORDER BY abs(z)) AS no_stronger
    FROM moments
)
SELECT experiment_name, metric, control_customers, treatment_customers, control_mean, treatment_mean,
    z AS z_score, p_value,
    if(z IS NULL, NULL, least(max(no_stronger * p_value) OVER (PARTITION BY experiment_name ORDER BY p_value), 1))
        AS holm_p
FROM tested
