SELECT experiment_name, measure AS covariate, mc AS control_mean, mt AS treatment_mean,
    (mt - mc) / nullif(sqrt((vc + vt) / 2), 0) AS standardized_difference,
    abs(standardized_difference) > 0.1 AS imbalanced
FROM {{arm_moments}}
