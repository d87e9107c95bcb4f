WITH numbered AS (
    SELECT *, row_number() OVER in_log AS place, count(*) OVER (PARTITION BY order_id) AS total,
        change_type = 'delete' OR lag(change_type, 1, 'delete') OVER in_log = 'delete'
            OR order_status IS DISTINCT FROM lag(order_status) OVER in_log AS is_boundary
    FROM (SELECT DISTINCT * FROM order_changes)
    WINDOW in_log AS (PARTITION BY order_id ORDER BY change_id)
)
SELECT order_id, count(*) FILTER (change_type <> 'delete') OVER boundaries AS period_number,
    order_status, changed_at AS valid_from, lead(changed_at) OVER boundaries AS valid_to,
    valid_to IS NULL AS is_current, ifnull(lead(place) OVER boundaries, total + 1) - place AS changes
FROM numbered WHERE is_boundary
WINDOW boundaries AS (PARTITION BY order_id ORDER BY change_id)
QUALIFY change_type <> 'delete'
