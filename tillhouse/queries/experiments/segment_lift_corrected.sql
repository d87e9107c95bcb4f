WITH units AS (
    SELECT *, {experiment_name: experiment_name, customer_state: customer_state} AS cell
    FROM {{clean_exposures}}
),
ranked AS (
    SELECT *, count(*) OVER (PARTITION BY experiment_name) AS m,
              row_number() OVER (PARTITION BY experiment_name ORDER BY p_value, customer_state) AS j
    FROM {{arm_comparison}} WHERE p_value IS NOT NULL
),
corrected AS (
    SELECT a.experiment_name, a.customer_state, a.control_users + a.treatment_users AS users,
        a.absolute_lift, a.p_value,
        least(max((b.m - b.j + 1) * b.p_value) FILTER (b.j <= a.j), 1) AS holm_p,
        least(min(b.m * b.p_value / b.j) FILTER (b.j >= a.j), 1) AS bh_p
    FROM ranked a JOIN ranked b USING (experiment_name) GROUP BY ALL
)
SELECT *, holm_p < 0.05 AS holm_significant, bh_p < 0.05 AS bh_significant FROM corrected
