WITH chosen AS (
    SELECT seller_id, seller_id[1:8] || '...' AS short_id, min(seller_state) AS seller_state,
           count(*) AS orders, count(*) FILTER (late = 1) AS late_orders,
           round_even(late_orders / count(*) * 100 * 10, 0) / 10 AS late_pct
    FROM records GROUP BY seller_id HAVING count(*) >= 20
    ORDER BY late_orders DESC, seller_id LIMIT 10
)
SELECT *, row_number() OVER (ORDER BY late_pct DESC, seller_id)::INTEGER AS position FROM chosen
