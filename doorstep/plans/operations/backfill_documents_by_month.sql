SELECT coalesce(strftime(purchase_timestamp, '%Y-%m'), 'unknown') AS purchase_month,
       count(*) AS orders, count(*) FILTER (late = 1) AS late_orders,
       CASE WHEN row_number() OVER (ORDER BY purchase_month) = 1 THEN 3
            WHEN row_number() OVER (ORDER BY purchase_month) <= count(*) OVER () // 2 THEN 1
            ELSE 2 END AS written_by
FROM records GROUP BY purchase_month
