-- The order fact with exact amounts.
SELECT
    o.order_id, c.customer_unique_id, c.customer_city, c.customer_state, o.order_status,
    o.order_purchase_timestamp, o.order_approved_at, o.order_delivered_customer_date,
    o.order_estimated_delivery_date, o.purchase_year, o.purchase_month,
    lines.item_revenue, lines.freight_value, paid.payment_value,
    lines.item_count, lines.distinct_products, lines.seller_count,
    paid.max_installments, paid.payment_types, scores.review_score,
    o.delivered_on_time, o.delivery_days
FROM (SELECT DISTINCT * FROM {{timed_orders}}) o
LEFT JOIN (SELECT DISTINCT * FROM customers) c USING (customer_id)
LEFT JOIN {{review_rollup}} scores USING (order_id),
LATERAL (
    SELECT ifnull(sum(i.price), 0) AS item_revenue,
           ifnull(sum(i.freight_value), 0) AS freight_value,
           count(*) AS item_count,
           count(DISTINCT i.product_id) AS distinct_products,
           count(DISTINCT i.seller_id) AS seller_count
    FROM (SELECT DISTINCT * FROM order_items) i WHERE i.order_id = o.order_id
) lines,
LATERAL (
    SELECT ifnull(sum(p.payment_value), 0) AS payment_value,
           max(p.payment_installments) AS max_installments,
           if(count(*) > 0,
              ifnull(string_agg(DISTINCT p.payment_type, ',' ORDER BY p.payment_type), ''),
              NULL) AS payment_types
    FROM (SELECT DISTINCT * FROM payments) p WHERE p.order_id = o.order_id
) paid
