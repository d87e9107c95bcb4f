SELECT * REPLACE (
    item_revenue::DOUBLE AS item_revenue,
    freight_value::DOUBLE AS freight_value,
    payment_value::DOUBLE AS payment_value)
FROM {{order_fact}}
