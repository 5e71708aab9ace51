SELECT *, observed >= minimum AS passed
FROM (
    SELECT 'orders' AS gate, count(*) AS observed, 1000::BIGINT AS minimum FROM loaded_orders
    UNION ALL SELECT 'deliveries', count(customer_delivery_timestamp), 500 FROM loaded_orders
    UNION ALL SELECT 'model_rows', count(DISTINCT order_id), 50 FROM delivered_lines
)
