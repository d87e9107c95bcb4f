SELECT row_number() OVER (ORDER BY item_revenue DESC NULLS LAST, seller_id NULLS FIRST,
                                   seller_city NULLS FIRST, seller_state NULLS FIRST) AS position,
    seller_id, seller_city, seller_state, item_revenue, average_review_score
FROM {{seller_performance}}
QUALIFY position <= 20
