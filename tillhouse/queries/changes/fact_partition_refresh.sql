SELECT partition_label,
    EXISTS (FROM {{touched_dates}} WHERE strftime(day, '%Y-%m') IS NOT DISTINCT FROM partition_label)
        AS rewritten,
    count(*) AS fact_rows, count(*) FILTER (order_status = 'delivered') AS delivered_rows,
    sum(item_revenue)::DOUBLE AS item_revenue, sum(payment_value)::DOUBLE AS payment_value
FROM (SELECT *, strftime(order_purchase_timestamp, '%Y-%m') AS partition_label FROM {{current_fact}})
GROUP BY partition_label
