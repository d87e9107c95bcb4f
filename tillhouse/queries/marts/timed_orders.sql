-- Every order row with what follows from its times.
SELECT *,
    order_purchase_timestamp::DATE AS order_date,
    year(order_date) AS purchase_year,
    month(order_date) AS purchase_month,
    if(order_delivered_customer_date IS NOT NULL,
       ifnull(order_delivered_customer_date <= order_estimated_delivery_date, false)::INT,
       NULL) AS delivered_on_time,
    order_delivered_customer_date::DATE - order_date AS delivery_days
FROM shop_orders
