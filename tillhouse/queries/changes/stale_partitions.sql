WITH sides AS (
    SELECT * EXCLUDE (side), bool_or(side = 'old') AS is_old, bool_or(side = 'new') AS is_new
    FROM (SELECT *, 'old' AS side FROM shop_orders
          UNION ALL SELECT *, 'new' FROM {{orders_change_merge}})
    GROUP BY ALL
)
SELECT strftime(order_purchase_timestamp, '%Y-%m') AS partition_label,
    count(*) FILTER (is_old) AS stored_rows, count(*) FILTER (is_new) AS current_rows,
    count(*) FILTER (NOT is_new) AS outdated_rows, count(*) FILTER (NOT is_old) AS new_rows,
    bool_or(is_old <> is_new) AS stale
FROM sides GROUP BY ALL
