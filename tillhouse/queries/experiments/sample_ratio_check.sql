WITH units AS (
    SELECT *, {experiment_name: experiment_name, exposure_date: unnest([exposed_at::DATE, NULL])} AS cell
    FROM {{clean_exposures}}
)
SELECT experiment_name, exposure_date, control_users, treatment_users, chi_square,
    srm_p_value AS p_value, srm_detected
FROM {{arm_comparison}}
