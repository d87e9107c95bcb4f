SELECT experiment_name, variant, count(*) AS users, sum(converted)::BIGINT AS conversions,
    avg(converted) AS conversion_rate, avg(payment_value) AS average_order_value,
    avg(delivery_days) AS average_delivery_days
FROM {{clean_exposures}} GROUP BY ALL
