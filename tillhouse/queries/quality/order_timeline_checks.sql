WITH orders(id, customer, status, bought, approved, shipped, arrived, promised) AS (
    SELECT DISTINCT * FROM shop_orders
),
defects AS (
    SELECT greatest(count(*), 1) AS total,
        count(*) FILTER (approved < bought) AS approved_before_purchase,
        count(*) FILTER (shipped < bought) AS handed_over_before_purchase,
        count(*) FILTER (arrived < bought) AS delivered_before_purchase,
        count(*) FILTER (arrived < shipped) AS delivered_before_handover,
        count(*) FILTER (promised::DATE < bought::DATE) AS promised_before_purchase,
        count(*) FILTER (status = 'delivered' AND arrived IS NULL) AS delivered_without_time,
        count(arrived) FILTER (status = 'canceled') AS canceled_with_delivery
    FROM orders
)
SELECT name, if(found * 1000 <= total, 'PASS', 'FAIL') AS status,
    round_even(found / total, 6) AS observed, '<= 0.001' AS expectation
FROM (UNPIVOT defects ON COLUMNS(* EXCLUDE (total)) INTO NAME name VALUE found)
