SELECT order_id, sum(payment_value)::DOUBLE AS payment_value,
    max(payment_installments) AS max_installments,
    ifnull(string_agg(DISTINCT payment_type, ',' ORDER BY payment_type), '') AS payment_types
FROM (SELECT DISTINCT * FROM payments) GROUP BY ALL
