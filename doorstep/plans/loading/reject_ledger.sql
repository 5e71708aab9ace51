WITH verdicts AS (
    SELECT 'raw_customers' AS table_name, line_no, CASE
        WHEN customer_id IS NULL THEN 'null_key'
        WHEN line_no NOT IN (SELECT line_no FROM first_customers) THEN 'repeated_key'
        WHEN customer_id NOT IN (SELECT customer_id FROM loaded_customers) THEN 'broken_rule'
    END AS reason FROM raw_customers
    UNION ALL
    SELECT 'raw_sellers', line_no, CASE
        WHEN seller_id IS NULL THEN 'null_key'
        WHEN line_no NOT IN (SELECT line_no FROM first_sellers) THEN 'repeated_key'
        WHEN seller_id NOT IN (SELECT seller_id FROM loaded_sellers) THEN 'broken_rule'
    END FROM raw_sellers
    UNION ALL
    SELECT 'raw_products', line_no, CASE
        WHEN product_id IS NULL THEN 'null_key'
        WHEN line_no NOT IN (SELECT line_no FROM first_products) THEN 'repeated_key'
        WHEN product_id NOT IN (SELECT product_id FROM loaded_products) THEN 'broken_rule'
    END FROM raw_products
    UNION ALL
    SELECT 'raw_orders', line_no, CASE
        WHEN order_id IS NULL THEN 'null_key'
        WHEN line_no NOT IN (SELECT line_no FROM first_orders) THEN 'repeated_key'
        WHEN (customer_id IN (SELECT customer_id FROM loaded_customers)) IS NOT TRUE
            THEN 'missing_parent'
        WHEN order_id NOT IN (SELECT order_id FROM loaded_orders) THEN 'broken_rule'
    END FROM raw_orders
    UNION ALL
    SELECT 'raw_order_items', line_no, CASE
        WHEN order_id IS NULL OR order_item_id IS NULL THEN 'null_key'
        WHEN (order_id IN (SELECT order_id FROM loaded_orders)
              AND product_id IN (SELECT product_id FROM loaded_products)
              AND seller_id IN (SELECT seller_id FROM loaded_sellers)) IS NOT TRUE
            THEN 'missing_parent'
        WHEN line_no NOT IN (SELECT line_no FROM first_items) THEN 'repeated_key'
        WHEN NOT EXISTS (
            FROM loaded_items i WHERE i.order_id = r.order_id AND i.item_seq = r.order_item_id
        ) THEN 'broken_rule'
    END FROM raw_order_items r
    UNION ALL
    SELECT 'raw_order_reviews', line_no, CASE
        WHEN review_id IS NULL THEN 'null_key'
        WHEN line_no NOT IN (SELECT line_no FROM first_reviews) THEN 'repeated_key'
        WHEN (order_id IN (SELECT order_id FROM loaded_orders)) IS NOT TRUE THEN 'missing_parent'
        WHEN review_id NOT IN (SELECT review_id FROM loaded_reviews) THEN 'broken_rule'
    END FROM raw_order_reviews
)
SELECT * FROM verdicts WHERE reason IS NOT NULL
