-- To be evaluated after the change feed.
SELECT 'customers' AS table_name, count(*) AS row_count FROM loaded_customers
UNION ALL SELECT 'sellers', count(*) FROM loaded_sellers
UNION ALL SELECT 'products', count(*) FROM loaded_products
UNION ALL SELECT 'orders', count(*) FROM loaded_orders
UNION ALL SELECT 'order_items', count(*) FROM loaded_items
UNION ALL SELECT 'order_reviews', count(*) FROM loaded_reviews
UNION ALL SELECT 'order_documents', count(*) FROM order_documents
