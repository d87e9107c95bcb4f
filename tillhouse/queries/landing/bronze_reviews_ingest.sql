SELECT file_id,
    max(text) FILTER (name = 'review_id') AS review_id,
    max(text) FILTER (name = 'order_id') AS order_id,
    (max(text) FILTER (name = 'review_score' AND regexp_full_match(text, '-?\d{1,9}')))::INT
        AS review_score,
    max(text) FILTER (name = 'review_comment_message') AS review_comment_message,
    max(time) FILTER (name = 'review_creation_date') AS review_creation_date,
    max(time) FILTER (name = 'review_answer_timestamp') AS review_answer_timestamp
FROM {{landed_values}}
WHERE source_name = 'reviews' AND record_number > 1
GROUP BY file_id, record_number
