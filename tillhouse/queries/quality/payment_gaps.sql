SELECT date_trunc('month', order_purchase_timestamp)::DATE AS month_start,
    CASE WHEN item_count = 0 THEN 'no_items' WHEN surplus = 0 THEN 'settled'
         WHEN payment_value = 0 THEN 'unpaid' ELSE if(surplus < 0, 'underpaid', 'overpaid')
    END AS settlement,
    count(*) AS orders, sum(item_revenue + freight_value)::DOUBLE AS billed,
    sum(payment_value)::DOUBLE AS paid, sum(surplus)::DOUBLE AS gap
FROM (SELECT *, payment_value - item_revenue - freight_value AS surplus FROM {{order_fact}})
GROUP BY ALL
