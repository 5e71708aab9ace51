SELECT seller_id, count(item_seq) AS item_rows, coalesce(sum(price), 0)::DECIMAL(20, 2) AS revenue,
       count(*) FILTER (carrier_delivery_timestamp > shipping_limit) AS missed_limits,
       count(DISTINCT order_id) AS orders,
       count(DISTINCT order_id) FILTER (
           order_status = 'delivered' AND customer_delivery_timestamp IS NOT NULL
       ) AS delivered_orders,
       count(DISTINCT order_id) FILTER (
           order_status = 'delivered' AND customer_delivery_timestamp > estimated_delivery_date
       ) AS late_orders,
       any_value(score) AS mean_score
FROM loaded_sellers
LEFT JOIN loaded_items USING (seller_id)
LEFT JOIN loaded_orders USING (order_id)
LEFT JOIN (
    SELECT seller_id, avg(review_score) AS score
    FROM (SELECT DISTINCT seller_id, review_id, review_score FROM lines) GROUP BY seller_id
) USING (seller_id)
GROUP BY seller_id
