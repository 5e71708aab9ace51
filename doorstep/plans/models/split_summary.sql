WITH sizes AS (
    SELECT count(*) AS n, count(*) FILTER (late = 1) AS n_late, (n + 4) // 5 AS t,
           (2 * t * n_late + n) // nullif(2 * n, 0) AS t_late
    FROM records
),
cells AS (
    SELECT unnest(['test', 'test', 'train', 'train']) AS split, unnest([0, 1, 0, 1]) AS late,
           unnest([t - t_late, t_late, n - n_late - t + t_late, n_late - t_late]) AS orders
    FROM sizes
)
SELECT *, 100 * orders / sum(orders) OVER side AS share_pct,
       if(split = 'train', sum(orders) OVER side / (count(*) OVER side * orders), NULL)
           AS class_weight
FROM cells WHERE orders > 0 WINDOW side AS (PARTITION BY split)
