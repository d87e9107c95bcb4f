FROM reviews
QUALIFY row_number() OVER (
    PARTITION BY review_id
    ORDER BY review_answer_timestamp DESC NULLS LAST, order_id DESC NULLS LAST,
             review_score DESC NULLS LAST, review_creation_date DESC NULLS LAST,
             review_comment_message DESC NULLS LAST) = 1
