-- Tests, guardrails and decision for each experiment of the table `analysed`.
WITH units AS (SELECT *, {experiment_name: experiment_name} AS cell FROM analysed),
guardrails AS (
    SELECT experiment_name,
        avg(payment_value) FILTER (variant = 'control') AS control_average_order_value,
        avg(payment_value) FILTER (variant = 'treatment') AS treatment_average_order_value,
        treatment_average_order_value - control_average_order_value AS absolute_aov_change,
        avg(delivery_days) FILTER (variant = 'control') AS control_average_delivery_days,
        avg(delivery_days) FILTER (variant = 'treatment') AS treatment_average_delivery_days
    FROM analysed GROUP BY experiment_name
)
SELECT * EXCLUDE (control_users, treatment_users),
    if(significant AND absolute_lift > 0 AND NOT srm_detected, 'SHIP', 'HOLD') AS decision
FROM {{arm_comparison}} JOIN guardrails USING (experiment_name)
