WITH pairs AS (
    SELECT r.order_id, r.seller_id, h.late,
           h.customer_delivery_timestamp >= r.purchase_timestamp - INTERVAL 90 DAY AS recent
    FROM records r
    LEFT JOIN records h ON h.seller_id = r.seller_id AND h.order_id <> r.order_id
        AND h.customer_delivery_timestamp < r.purchase_timestamp
)
SELECT order_id, seller_id, count(late) AS prior_orders, count(*) FILTER (late = 1) AS prior_late,
       prior_late / nullif(prior_orders, 0) AS prior_late_rate,
       count(*) FILTER (recent) AS recent_orders,
       count(*) FILTER (recent AND late = 1) AS recent_late
FROM pairs GROUP BY order_id, seller_id
