FROM {{seller_performance}}
ORDER BY item_revenue DESC NULLS LAST, COLUMNS('^seller_') NULLS FIRST
