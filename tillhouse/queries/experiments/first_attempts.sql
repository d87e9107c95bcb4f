-- The first usable log row of each exposure, with its measures as numbers or null.
SELECT experiment_name, exposure_id, customer_unique_id, customer_state, variant, exposed_at,
    if(converted = 1, 1, 0) AS converted,
    try_cast(regexp_extract(COLUMNS('payment_value|freight_value|delivery_days'),
                            '^ *(-?\d+(\.\d+)?) *$', 1) AS DOUBLE)
FROM exposures
WHERE exposure_id IS NOT NULL AND variant IN ('control', 'treatment')
QUALIFY row_number() OVER (PARTITION BY experiment_name, exposure_id ORDER BY log_id) = 1
