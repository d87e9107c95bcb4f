WITH periods(period, first_day, last_day) AS (
    VALUES ('all', DATE '-infinity', DATE 'infinity'), ('quarter', DATE '2024-07-01', DATE '2024-09-30')
),
days AS (FROM periods LEFT JOIN {{daily_sales_kpis}} ON order_date BETWEEN first_day AND last_day),
panels(period, panel, item, metrics, figures, label) AS (
    SELECT period, 'cards', 'total', ['orders', 'revenue', 'average_order_value', 'on_time_rate'],
        [ifnull(sum(orders), 0), ifnull(sum(revenue), 0), ifnull(sum(revenue) / sum(orders), 0),
         sum(ifnull(on_time_delivery_rate, 0) * orders) / sum(orders)]::DOUBLE[], NULL
    FROM days GROUP BY period
    UNION ALL
    SELECT period, 'trend', order_date::VARCHAR, ['revenue', 'average_review_score', 'average_delivery_days'],
        [revenue, average_review_score, average_delivery_days], NULL
    FROM days WHERE order_date IS NOT NULL
    UNION ALL
    SELECT period, 'sellers', "position"::VARCHAR, ['item_revenue', 'average_review_score'],
        [item_revenue, average_review_score], seller_id
    FROM periods, {{top_sellers}}
    UNION ALL
    SELECT period, 'experiment', experiment_name, ['absolute_lift', 'p_value', 'srm_detected'],
        [absolute_lift, p_value, srm_detected::DOUBLE], decision
    FROM periods, {{experiment_run}}
)
SELECT period, panel, item, unnest(metrics) AS metric, unnest(figures) AS value, label FROM panels
