SELECT dimension, period::INTEGER AS period, count(*) AS orders,
       count(*) FILTER (late = 1) AS late_orders, late_orders / count(*) AS late_rate
FROM (
    SELECT late, unnest(['weekday', 'month', 'year_month']) AS dimension,
           unnest([isodow(purchase_timestamp), month(purchase_timestamp),
                   year(purchase_timestamp) * 100 + month(purchase_timestamp)]) AS period
    FROM records WHERE purchase_timestamp IS NOT NULL
)
GROUP BY dimension, period
