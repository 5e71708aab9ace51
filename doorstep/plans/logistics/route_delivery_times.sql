WITH legs AS (
    SELECT r.*,
           (epoch_us(carrier_delivery_timestamp) - epoch_us(r.purchase_timestamp)) / 3600e6
               AS handling,
           (epoch_us(r.customer_delivery_timestamp) - epoch_us(carrier_delivery_timestamp)) / 3600e6
               AS transit,
           handling >= 0 AND transit >= 0 AS timed
    FROM records r JOIN loaded_orders USING (order_id)
)
SELECT seller_state, customer_state, count(*) AS orders, count(*) FILTER (late = 1) AS late_orders,
       quantile_cont(actual_days, 0.5) AS median_days, quantile_cont(actual_days, 0.9) AS p90_days,
       count(*) FILTER (timed) AS timed_orders, avg(handling) FILTER (timed) AS handling_hours,
       avg(transit) FILTER (timed) AS transit_hours
FROM legs GROUP BY seller_state, customer_state
