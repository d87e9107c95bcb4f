SELECT order_status, ifnull(order_status IN {{allowed_statuses}}, false) AS allowed,
    count(*) AS order_rows, count(*) / sum(count(*)) OVER () AS share
FROM (SELECT DISTINCT * FROM shop_orders) GROUP BY order_status
