SELECT customer_state, count(*) AS orders, count(*) FILTER (late = 1) / count(*) AS late_rate,
       row_number() OVER (ORDER BY late_rate DESC, customer_state)::INTEGER AS position
FROM records WHERE customer_state IS NOT NULL GROUP BY customer_state QUALIFY position <= 10
