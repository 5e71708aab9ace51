SELECT late_by_time, late_by_days, count(order_id) AS orders
FROM (VALUES (false, false), (false, true), (true, false), (true, true))
    g(late_by_time, late_by_days)
LEFT JOIN records ON (late = 1) = late_by_time AND (actual_days > promised_days) = late_by_days
GROUP BY ALL
