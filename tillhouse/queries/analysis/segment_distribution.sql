WITH rfm AS {{customer_rfm}}
SELECT segment, count(*) AS customers, count(*) / (SELECT count(*) FROM rfm) AS customer_share,
    sum(rfm.monetary_value::DECIMAL(18, 2))::DOUBLE AS monetary_value,
    avg(rfm.monetary_value) AS average_monetary_value,
    avg(frequency) AS average_frequency, avg(recency_days) AS average_recency_days
FROM rfm GROUP BY segment
