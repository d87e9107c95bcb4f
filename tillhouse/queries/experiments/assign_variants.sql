SELECT unit_type, unit_id,
    ('0x' || sha256('20260910:' || unit_id)[:16])::UBIGINT / (2 ** 64 - 1) AS assignment_u,
    if(assignment_u < 0.5, 'treatment', 'control') AS variant
FROM (SELECT 'order' AS unit_type, order_id AS unit_id FROM shop_orders
      UNION SELECT 'customer', customer_unique_id FROM customers)
WHERE unit_id IS NOT NULL
