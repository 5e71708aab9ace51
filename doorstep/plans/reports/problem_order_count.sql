SELECT count(*) FILTER (review_score IN (1, 2)) AS problem_orders,
       count(*) FILTER (review_score IN (0, 1, 2)) AS with_unreviewed
FROM records WHERE late = 1
