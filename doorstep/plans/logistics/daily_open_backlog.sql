WITH dated AS (
    SELECT purchase_timestamp::DATE AS bought, customer_delivery_timestamp::DATE AS delivered,
           estimated_delivery_date::DATE AS due
    FROM loaded_orders
    WHERE purchase_timestamp IS NOT NULL
      AND coalesce(order_status, '') NOT IN ('canceled', 'unavailable')
)
SELECT day, count(*) FILTER (bought = day) AS purchased,
       count(*) FILTER (delivered IS NULL OR delivered > day) AS open_orders,
       count(*) FILTER ((delivered IS NULL OR delivered > day) AND due <= day) AS overdue_orders
FROM (SELECT DISTINCT bought AS day FROM dated) JOIN dated ON bought <= day
GROUP BY day
