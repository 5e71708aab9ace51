SELECT review_score, nullif(count(*) FILTER (late = 0), 0) AS on_time_orders,
       nullif(count(*) FILTER (late = 1), 0) AS late_orders
FROM records GROUP BY review_score
