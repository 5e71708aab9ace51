SELECT 'raw_orders' AS table_name, line_no, 'customer_id' AS column_name, customer_id AS missing_id
FROM raw_orders ANTI JOIN raw_customers USING (customer_id)
UNION ALL
SELECT 'raw_order_items', line_no, 'order_id', order_id
FROM raw_order_items ANTI JOIN raw_orders USING (order_id)
UNION ALL
SELECT 'raw_order_items', line_no, 'product_id', product_id
FROM raw_order_items ANTI JOIN raw_products USING (product_id)
UNION ALL
SELECT 'raw_order_items', line_no, 'seller_id', seller_id
FROM raw_order_items ANTI JOIN raw_sellers USING (seller_id)
UNION ALL
SELECT 'raw_order_reviews', line_no, 'order_id', order_id
FROM raw_order_reviews ANTI JOIN raw_orders USING (order_id)
