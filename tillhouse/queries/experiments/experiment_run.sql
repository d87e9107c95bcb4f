WITH analysed AS (
    SELECT 'checkout_reassurance_banner' AS experiment_name, variant, converted,
           order_value_guardrail AS payment_value, delivery_days_guardrail AS delivery_days
    FROM {{experiment_assignments}}
)
SELECT experiment_name, 0.05::DOUBLE AS alpha, * EXCLUDE (experiment_name)
FROM {{experiment_results}} WHERE p_value IS NOT NULL
