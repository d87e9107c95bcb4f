WITH labelled AS (
    SELECT *, strftime(order_purchase_timestamp, '%Y-%m') AS partition_label,
           count(*) OVER (PARTITION BY partition_label, order_id) AS versions
    FROM {{current_fact}}
),
months AS (
    SELECT partition_label,
        (SELECT count(*) FROM {{orders_change_merge}} o
         WHERE strftime(o.order_purchase_timestamp, '%Y-%m') IS NOT DISTINCT FROM partition_label)
            AS order_rows,
        count(*) AS fact_rows,
        count(DISTINCT order_id) FILTER (versions > 1) / count(*) AS duplicate_order_rate,
        avg((least(item_revenue, freight_value, payment_value) < 0)::INT) AS negative_amount_rate,
        avg((customer_unique_id IS NULL)::INT) AS missing_customer_rate
    FROM labelled GROUP BY partition_label
)
SELECT *, if(order_rows = fact_rows AND duplicate_order_rate + negative_amount_rate = 0
             AND missing_customer_rate <= 0.001, 'PASS', 'FAIL') AS status
FROM months
