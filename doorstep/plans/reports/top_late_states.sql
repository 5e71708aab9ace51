SELECT customer_state, count(*) AS late_orders,
       round_even(sum(actual_days - promised_days) / count(*) * 10, 0) / 10 AS mean_extra_days,
       row_number() OVER (ORDER BY late_orders DESC, customer_state NULLS LAST)::INTEGER AS position
FROM records WHERE late = 1 GROUP BY customer_state QUALIFY position <= 10
