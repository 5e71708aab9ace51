WITH counts AS (
    SELECT 'customers' AS check_name, count(*) AS row_count FROM loaded_customers
    UNION ALL SELECT 'sellers', count(*) FROM loaded_sellers
    UNION ALL SELECT 'products', count(*) FROM loaded_products
    UNION ALL SELECT 'orders', count(*) FROM loaded_orders
    UNION ALL SELECT 'order_items', count(*) FROM loaded_items
    UNION ALL SELECT 'order_reviews', count(*) FROM loaded_reviews
    UNION ALL SELECT 'orphan_orders', count(*)
        FROM loaded_orders ANTI JOIN loaded_customers USING (customer_id)
    UNION ALL SELECT 'orphan_items', count(*)
        FROM loaded_items ANTI JOIN loaded_products USING (product_id)
    UNION ALL SELECT 'order_lines', count(*) FROM lines
    UNION ALL SELECT 'late_by_status', count(*)
        FROM (SELECT DISTINCT order_status FROM loaded_orders)
    UNION ALL SELECT 'category_review_scores', count(*)
        FROM (SELECT DISTINCT category_name FROM lines)
    UNION ALL SELECT 'state_ticket', least(count(*), 10)
        FROM (SELECT DISTINCT customer_state FROM lines)
)
SELECT *, row_count = 0 OR NOT starts_with(check_name, 'orphan') AS passed FROM counts
