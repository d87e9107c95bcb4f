WITH cleaned AS {{clean_exposures}},
weeks AS (SELECT DISTINCT experiment_name, date_trunc('week', exposed_at)::DATE AS week FROM cleaned),
units AS (
    SELECT *, {experiment_name: experiment_name, week: week} AS cell
    FROM cleaned JOIN weeks USING (experiment_name) WHERE exposed_at::DATE < week + 7
)
SELECT experiment_name, count(*) OVER runs_of AS runs, week AS latest_week,
    if(significant AND absolute_lift > 0 AND NOT srm_detected, 'SHIP', 'HOLD') AS decision,
    absolute_lift, p_value, srm_detected,
    max(treatment_rate) OVER runs_of - max(control_rate) OVER runs_of AS measure_absolute_lift,
    measure_absolute_lift / nullif(max(control_rate) OVER runs_of, 0) AS measure_relative_lift
FROM {{arm_comparison}}
WINDOW runs_of AS (PARTITION BY experiment_name)
QUALIFY week = max(week) OVER runs_of
