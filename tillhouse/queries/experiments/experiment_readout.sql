WITH analysed AS {{clean_exposures}}
SELECT * EXCLUDE (control_rate, treatment_rate, relative_lift, standard_error, z_score, ci_low,
                  ci_high, chi_square)
FROM {{experiment_results}}
