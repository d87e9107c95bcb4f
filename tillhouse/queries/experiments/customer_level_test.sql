WITH people AS (
    SELECT experiment_name, count(*) AS attempts, max(converted) AS converted,
        CASE WHEN customer_unique_id IS NULL THEN 'anonymous'
             WHEN min(e.variant) <> max(e.variant) THEN 'crossover'
             ELSE min(e.variant) END AS variant
    FROM {{clean_exposures}} e GROUP BY experiment_name, customer_unique_id
),
units AS (
    SELECT *, {experiment_name: experiment_name} AS cell
    FROM people WHERE variant IN ('control', 'treatment')
),
sizes AS (
    SELECT experiment_name, sum(if(variant = 'anonymous', attempts, 0))::BIGINT AS anonymous_exposures,
        count(*) FILTER (variant = 'crossover') AS crossover_customers,
        count(*) FILTER (variant = 'control') AS control_customers,
        count(*) FILTER (variant = 'treatment') AS treatment_customers
    FROM people GROUP BY ALL
)
SELECT sizes.*, control_rate, treatment_rate, absolute_lift, p_value, ci_low, ci_high, significant
FROM sizes LEFT JOIN {{arm_comparison}} USING (experiment_name)
