WITH entries AS (SELECT *, count(*) AS copies FROM exposures GROUP BY ALL),
seen AS (
    SELECT *, count(*) OVER attempt AS attempt_rows,
        bool_or(variant = 'control') OVER attempt AND bool_or(variant = 'treatment') OVER attempt
            AS attempt_in_both,
        bool_or(variant = 'control') OVER person AND bool_or(variant = 'treatment') OVER person
            AS person_in_both
    FROM entries
    WINDOW attempt AS (PARTITION BY experiment_name, exposure_id),
           person AS (PARTITION BY experiment_name, customer_unique_id)
)
SELECT experiment_name, sum(copies - 1)::BIGINT AS redelivered_rows, count(*) AS log_rows,
    count(*) - count(exposure_id) AS missing_ids,
    count(*) FILTER (variant IS NULL OR variant NOT IN ('control', 'treatment')) AS unknown_variants,
    count(DISTINCT exposure_id) FILTER (attempt_rows > 1) AS duplicate_ids,
    count(DISTINCT exposure_id) FILTER (attempt_in_both) AS conflicting_ids,
    count(DISTINCT customer_unique_id) FILTER (person_in_both) AS crossover_customers,
    if(missing_ids = 0 AND duplicate_ids = 0, 'PASS', 'FAIL') AS status
FROM seen GROUP BY experiment_name
