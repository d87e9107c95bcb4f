SELECT * REPLACE (
    least(greatest(ifnull(payment_value, 0), 0), 1000) AS payment_value,
    least(greatest(ifnull(freight_value, 0), 0), 300) AS freight_value,
    least(greatest(ifnull(delivery_days, 12), 0), 90) AS delivery_days)
FROM {{first_attempts}}
