-- Frequency and spend scores, code and segment for the table `recency_scored`.
SELECT *, format('{}{}{}', r_score, f_score, m_score) AS rfm_code,
    if(f_score >= 3,
       if(r_score <= 2, 'At Risk', if(least(r_score, f_score) >= 4, 'Champions', 'Loyal')),
       if(r_score >= 4, 'Promising', 'Needs Attention')) AS segment
FROM (
    SELECT *, ntile(5) OVER (ORDER BY frequency, customer_unique_id) AS f_score,
              ntile(5) OVER (ORDER BY monetary_value, customer_unique_id) AS m_score
    FROM recency_scored
)
