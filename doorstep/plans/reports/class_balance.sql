SELECT late, if(late = 1, 'Tardío', 'A tiempo') AS label, count(*) AS orders,
       count(*) / (SELECT count(*) FROM records) AS share
FROM records GROUP BY late
