SELECT seller_id, count(*) AS orders, count(*) FILTER (late = 1) AS late_orders,
       late_orders / count(*) AS late_rate,
       row_number() OVER (ORDER BY late_rate DESC, seller_id)::INTEGER AS position
FROM records GROUP BY seller_id HAVING count(*) >= 20 QUALIFY position <= 10
