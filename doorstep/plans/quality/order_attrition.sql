WITH judged AS (
    SELECT order_id,
           (SELECT count(*) FROM loaded_items i WHERE i.order_id = o.order_id) AS items,
           (SELECT count(*) FROM loaded_reviews r WHERE r.order_id = o.order_id) AS reviews,
           CASE WHEN order_status IS DISTINCT FROM 'delivered' THEN 'not_delivered'
                WHEN customer_delivery_timestamp IS NULL THEN 'no_delivery_time'
                WHEN order_id NOT IN (SELECT order_id FROM loaded_items) THEN 'no_items'
                ELSE 'document' END AS outcome
    FROM loaded_orders o
)
SELECT outcome, count(order_id) AS orders, coalesce(sum(items), 0)::BIGINT AS item_rows,
       coalesce(sum(reviews), 0)::BIGINT AS review_rows,
       item_rows - count(order_id) FILTER (outcome = 'document') AS items_lost,
       review_rows - count(order_id) FILTER (outcome = 'document' AND reviews > 0) AS reviews_lost
FROM (VALUES ('not_delivered'), ('no_delivery_time'), ('no_items'), ('document')) g(outcome)
LEFT JOIN judged USING (outcome)
GROUP BY outcome
