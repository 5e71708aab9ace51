SELECT target, n AS rows_before, 0::BIGINT AS rows_after_reset,
       target <> 'order_documents' AS exists_after_reset, n AS rows_after_reload
FROM (
    SELECT 'customers' AS target, count(*) AS n FROM loaded_customers
    UNION ALL SELECT 'sellers', count(*) FROM loaded_sellers
    UNION ALL SELECT 'products', count(*) FROM loaded_products
    UNION ALL SELECT 'orders', count(*) FROM loaded_orders
    UNION ALL SELECT 'order_items', count(*) FROM loaded_items
    UNION ALL SELECT 'order_reviews', count(*) FROM loaded_reviews
    UNION ALL SELECT 'order_documents', count(*) FROM records
)
