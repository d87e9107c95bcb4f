SELECT experiment_name, variant, measure, count(*) AS users, count(*) - count(value) AS imputed,
    count(*) FILTER (value < 0) AS clipped_low, count(*) FILTER (value > bound) AS clipped_high,
    imputed / users AS imputed_share, (clipped_low + clipped_high) / users AS clipped_share
FROM (SELECT *, unnest(['payment_value', 'freight_value', 'delivery_days']) AS measure,
                unnest([payment_value, freight_value, delivery_days]) AS value,
                unnest([1000, 300, 90]) AS bound
      FROM {{first_attempts}})
GROUP BY experiment_name, variant, measure
