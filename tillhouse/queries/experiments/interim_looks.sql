WITH aged AS (
    SELECT *, exposed_at::DATE - min(exposed_at::DATE) OVER (PARTITION BY experiment_name) AS age
    FROM {{clean_exposures}}
),
units AS (
    SELECT *, {experiment_name: experiment_name, look: look} AS cell
    FROM aged JOIN range(1, 9) looks(look) ON age < 7 * look OR look = 8
)
SELECT experiment_name, look, control_users, treatment_users, absolute_lift, z_score, p_value,
    ifnull(p_value < 0.00625, false) AS crossed,
    crossed AND sum(crossed::INT) OVER (PARTITION BY experiment_name ORDER BY look) = 1 AS stop_here
FROM {{arm_comparison}}
