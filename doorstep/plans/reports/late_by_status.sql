WITH statuses AS (
    SELECT order_status, count(*) AS orders, count(customer_delivery_timestamp) AS with_delivery,
           count(*) FILTER (customer_delivery_timestamp > estimated_delivery_date) AS late_orders
    FROM loaded_orders GROUP BY order_status
)
SELECT *,
       ((20000 * late_orders + with_delivery) // nullif(2 * with_delivery, 0) * 0.01)
           ::DECIMAL(5, 2) AS late_pct,
       row_number() OVER (ORDER BY orders DESC, order_status NULLS LAST)::INTEGER AS position
FROM statuses
