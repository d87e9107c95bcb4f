WITH years AS (
    SELECT category, seller_id,
           ifnull(sum(price) FILTER (purchase_year = 2023), 0) AS earlier,
           ifnull(sum(price) FILTER (purchase_year = 2024), 0) AS later
    FROM {{delivered_lines}}
    WHERE purchase_year IN (2023, 2024) AND seller_id IS NOT NULL GROUP BY ALL
)
SELECT category,
    row_number() OVER (PARTITION BY category ORDER BY later - earlier DESC, seller_id) AS position,
    seller_id, earlier::DOUBLE AS base_revenue, later::DOUBLE AS current_revenue,
    (later - earlier)::DOUBLE AS revenue_change,
    (sum(later - earlier) OVER (PARTITION BY category))::DOUBLE AS category_change
FROM years QUALIFY position <= 5
