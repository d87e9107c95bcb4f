WITH drawn AS (
    SELECT *,
        ('0x' || sha256('20260910:' || order_id)[:16])::UBIGINT / (2 ** 64 - 1) AS assignment_u,
        ('0x' || sha256('20260911:' || order_id)[:16])::UBIGINT / (2 ** 64 - 1) AS outcome_u,
        least(greatest(payment_value, 0), 1000) AS order_value_guardrail,
        least(greatest(ifnull(delivery_days, 12), 0), 90)::DOUBLE AS delivery_days_guardrail,
        least(greatest(
            0.20 + 0.00003 * order_value_guardrail - 0.00012 * least(greatest(freight_value, 0), 300)
                + if(assignment_u < 0.5, 0.025, 0),
            0.02), 0.95) AS chance
    FROM {{fact_orders}}
)
SELECT order_id, payment_value, freight_value, delivery_days, assignment_u,
    if(assignment_u < 0.5, 'treatment', 'control') AS variant, outcome_u,
    (outcome_u < chance)::INT AS converted, order_value_guardrail, delivery_days_guardrail,
    chance AS simulated_conversion_probability
FROM drawn
