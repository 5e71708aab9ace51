WITH scored AS (
    SELECT category_name, count(review_id) AS reviews,
           ((200 * sum(review_score)::BIGINT + count(review_score))
               // nullif(2 * count(review_score), 0) * 0.01)::DECIMAL(3, 2) AS mean_score
    FROM lines GROUP BY category_name
)
SELECT *, row_number() OVER (ORDER BY mean_score NULLS LAST, category_name NULLS LAST)::INTEGER
    AS position
FROM scored
