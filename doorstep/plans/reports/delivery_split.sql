SELECT r.late = 1 AS late, if(r.late = 1, 'Tardío', 'A tiempo') AS label, count(*) AS orders,
       avg(actual_days) AS mean_days, row_number() OVER (ORDER BY r.late)::INTEGER AS position
FROM records r GROUP BY r.late
