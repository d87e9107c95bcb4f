WITH started AS (
    SELECT *, min(exposed_at) OVER (PARTITION BY experiment_name) AS started_at
    FROM {{clean_exposures}}
),
paired AS (
    SELECT experiment_name, variant = 'treatment' AS treated, converted AS y,
           least(greatest(ifnull(sum(f.payment_value), 0), 0), 1000)::DOUBLE AS x
    FROM started e LEFT JOIN {{order_fact}} f
        ON f.customer_unique_id = e.customer_unique_id AND f.order_purchase_timestamp < started_at
    GROUP BY experiment_name, exposure_id, variant, converted
),
slopes AS (
    SELECT experiment_name, ifnull(covar_pop(x, y) / nullif(var_pop(x), 0), 0) AS theta
    FROM paired GROUP BY ALL
),
arms AS (
    SELECT experiment_name, theta, if(treated, 1, -1) AS sign,
           avg(y) AS raw_mean, var_samp(y) / count(*) AS raw_variance,
           avg(y - theta * x) AS mean, var_samp(y - theta * x) / count(*) AS variance
    FROM paired JOIN slopes USING (experiment_name) GROUP BY ALL HAVING count(*) > 1
)
SELECT experiment_name, theta, sum(sign * raw_mean) AS raw_lift, sum(sign * mean) AS adjusted_lift,
    sqrt(sum(raw_variance)) AS raw_error, sqrt(sum(variance)) AS adjusted_error
FROM arms GROUP BY ALL HAVING count(*) = 2
