SELECT * REPLACE (
        item_revenue::DECIMAL(19, 4) AS item_revenue,
        freight_value::DECIMAL(19, 4) AS freight_value,
        payment_value::DECIMAL(19, 4) AS payment_value,
        delivered_on_time::BIGINT AS delivered_on_time),
    order_purchase_timestamp::DATE AS order_purchase_date
FROM {{order_fact}}
