SELECT seller_state, count(DISTINCT seller_id) AS sellers,
    sum(m.item_revenue::DECIMAL(18, 2))::DOUBLE AS item_revenue,
    sum(m.freight_value::DECIMAL(18, 2))::DOUBLE AS freight_value,
    avg(m.average_review_score) AS average_review_score,
    nullif(corr(m.item_revenue, m.average_review_score), 'NaN') AS revenue_score_correlation
FROM {{seller_performance}} m GROUP BY ALL
