WITH recency_scored AS (
    SELECT *, 6 - ntile(5) OVER (ORDER BY recency_days DESC NULLS LAST, customer_unique_id) AS r_score
    FROM {{customer_metrics}}
)
FROM {{segmented_customers}}
