SELECT order_id, sum(price)::DOUBLE AS item_revenue, sum(freight_value)::DOUBLE AS freight_value,
    count(*) AS item_count, list_unique(list(product_id)) AS distinct_products,
    list_unique(list(seller_id)) AS seller_count
FROM (SELECT DISTINCT * FROM order_items) GROUP BY ALL
