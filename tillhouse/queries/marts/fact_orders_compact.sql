SELECT
    order_id, customer_unique_id, customer_state, order_status, order_purchase_timestamp,
    purchase_year, purchase_month,
    (SELECT ifnull(sum(price), 0) FROM order_items i WHERE i.order_id = o.order_id)::DOUBLE
        AS item_revenue,
    (SELECT ifnull(sum(i.freight_value), 0) FROM order_items i WHERE i.order_id = o.order_id)::DOUBLE
        AS freight_value,
    (SELECT ifnull(sum(p.payment_value), 0) FROM payments p WHERE p.order_id = o.order_id)::DOUBLE
        AS payment_value,
    (SELECT nullif(count(*), 0) FROM order_items i WHERE i.order_id = o.order_id) AS item_count,
    (SELECT count(DISTINCT seller_id) FROM order_items i WHERE i.order_id = o.order_id
     GROUP BY i.order_id) AS seller_count,
    (SELECT avg(r.review_score) FROM reviews r WHERE r.order_id = o.order_id) AS review_score,
    delivered_on_time, delivery_days
FROM {{timed_orders}} o LEFT JOIN customers USING (customer_id)
