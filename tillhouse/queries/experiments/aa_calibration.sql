WITH units AS (
    SELECT {experiment_name: experiment_name, seed: seed} AS cell, converted,
        if(('0x' || sha256(seed || ':' || exposure_id)[:16])::UBIGINT / (2 ** 64 - 1) < 0.5,
           'treatment', 'control') AS variant
    FROM (SELECT *, unnest(range(20260910, 20260910 + 200, 2)) AS seed
          FROM {{clean_exposures}} WHERE variant = 'control')
)
SELECT experiment_name, count(p_value) AS valid_splits,
    count(p_value) FILTER (significant) AS significant_splits,
    count(p_value) FILTER (srm_detected) AS mismatched_splits,
    avg(significant::INT) AS false_positive_rate
FROM {{arm_comparison}} GROUP BY ALL
