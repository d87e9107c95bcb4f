-- Each order's mean review score.
SELECT order_id, avg(review_score) AS review_score
FROM (SELECT DISTINCT * FROM reviews) GROUP BY ALL
