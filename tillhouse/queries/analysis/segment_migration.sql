WITH older AS (FROM shop_orders WHERE order_purchase_timestamp::DATE < DATE '2024-07-01'),
earlier AS (WITH shop_orders AS (FROM older) FROM {{customer_rfm}})
SELECT ifnull(earlier.segment, 'New') AS from_segment, later.segment AS to_segment,
    count(*) AS customers,
    sum((later.monetary_value - ifnull(earlier.monetary_value, 0))::DECIMAL(18, 2))::DOUBLE
        AS added_value
FROM {{customer_rfm}} later LEFT JOIN earlier USING (customer_unique_id)
GROUP BY ALL
