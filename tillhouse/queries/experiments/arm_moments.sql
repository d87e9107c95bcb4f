-- Size, mean and sample variance of each measure in each arm.
SELECT experiment_name, measure, count(c) AS nc, avg(c) AS mc, var_samp(c) AS vc,
                                 count(t) AS nt, avg(t) AS mt, var_samp(t) AS vt
FROM (SELECT *, if(variant = 'control', value, NULL) AS c, if(variant = 'treatment', value, NULL) AS t
      FROM {{clean_exposures}}
      UNPIVOT (value FOR measure IN (payment_value, freight_value, delivery_days)))
GROUP BY ALL
