WITH units AS (SELECT *, {experiment_name: experiment_name} AS cell FROM {{clean_exposures}})
SELECT * EXCLUDE (control_users, treatment_users, chi_square, srm_p_value, srm_detected)
FROM {{arm_comparison}}
