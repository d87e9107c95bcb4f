WITH amounts AS (
    SELECT order_id, copies, unnest(['item_revenue', 'freight_value']) AS measure,
           unnest([price, freight_value]) AS amount
    FROM (SELECT *, count(*) AS copies FROM order_items GROUP BY ALL)
    UNION ALL
    SELECT order_id, copies, 'payment_value', payment_value
    FROM (SELECT *, count(*) AS copies FROM payments GROUP BY ALL)
),
fact AS (
    FROM {{order_fact}} UNPIVOT (amount FOR measure IN (item_revenue, freight_value, payment_value))
),
mart AS (FROM {{seller_performance}} UNPIVOT (amount FOR measure IN (item_revenue, freight_value))),
totals AS (
    SELECT name AS measure,
        (SELECT ifnull(sum(amount * copies), 0) FROM amounts WHERE measure = name) AS raw_total,
        (SELECT ifnull(sum(amount), 0) FROM amounts WHERE measure = name) AS silver_total,
        (SELECT ifnull(sum(amount), 0) FROM amounts ANTI JOIN shop_orders USING (order_id)
         WHERE measure = name) AS orphan_total,
        (SELECT ifnull(sum(amount), 0) FROM fact WHERE measure = name) AS fact_total,
        (SELECT ifnull(sum(amount), 0) FROM fact WHERE measure = name AND order_status = 'delivered')
            AS delivered_total,
        (SELECT ifnull(sum(amount::DECIMAL(18, 2)), 0) FROM mart WHERE measure = name) AS mart_total
    FROM (VALUES ('item_revenue'), ('freight_value'), ('payment_value')) measures(name)
)
SELECT measure, COLUMNS('^(raw|silver|orphan|fact|delivered)_total')::DOUBLE,
    (fact_total + orphan_total - silver_total)::DOUBLE AS fan_out,
    if(measure = 'payment_value', NULL, mart_total::DOUBLE) AS seller_mart_total
FROM totals
