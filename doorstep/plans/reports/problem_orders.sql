SELECT order_id, order_status AS status, {state: customer_state} AS customer,
       {category: category_name} AS product,
       {promised_days: promised_days, actual_days: actual_days} AS delivery,
       {score: review_score, title: comment_title} AS review,
       row_number() OVER (ORDER BY order_id)::INTEGER AS position
FROM records WHERE late = 1 AND review_score IN (1, 2) QUALIFY position <= 10
