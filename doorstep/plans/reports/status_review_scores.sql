WITH statuses AS (
    SELECT order_status, count(DISTINCT order_id) AS orders,
           ((200 * sum(review_score)::BIGINT + count(review_score))
               // nullif(2 * count(review_score), 0) * 0.01)::DECIMAL(3, 2) AS mean_score
    FROM lines GROUP BY order_status
)
SELECT *, row_number() OVER (ORDER BY orders DESC, order_status NULLS LAST)::INTEGER AS position
FROM statuses
