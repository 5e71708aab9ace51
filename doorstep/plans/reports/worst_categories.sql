SELECT category_name AS category, count(*) AS orders,
       round_even(sum(review_score) / count(*) * 100, 0) / 100 AS mean_score,
       row_number() OVER (ORDER BY sum(review_score) / count(*), category_name)::INTEGER AS position
FROM records WHERE review_score > 0 GROUP BY category_name QUALIFY position <= 15
