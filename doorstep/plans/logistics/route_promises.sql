WITH timed AS (
    SELECT *,
           greatest(ceil((epoch_us(customer_delivery_timestamp) - epoch_us(purchase_timestamp))
               / 86400e6), 1)::INTEGER AS days_begun
    FROM records WHERE purchase_timestamp IS NOT NULL AND estimated_delivery_date IS NOT NULL
),
covered AS (
    SELECT *, 10 * count(*) OVER (route ORDER BY days_begun) >= 9 * count(*) OVER route AS enough
    FROM timed WINDOW route AS (PARTITION BY seller_state, customer_state)
)
SELECT seller_state, customer_state, count(*) AS orders, avg(promised_days) AS mean_promised_days,
       avg(1 - late) AS kept_rate, min(days_begun) FILTER (enough) AS safe_days
FROM covered GROUP BY seller_state, customer_state
