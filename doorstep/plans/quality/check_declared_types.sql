WITH texts AS (
    SELECT 'raw_customers' AS table_name, line_no, name, value
    FROM (UNPIVOT raw_customers ON COLUMNS('^customer_'))
    UNION ALL
    SELECT 'raw_sellers', line_no, name, value FROM (UNPIVOT raw_sellers ON COLUMNS('^seller_'))
    UNION ALL
    SELECT 'raw_products', line_no, name, value
    FROM (UNPIVOT raw_products ON product_id, product_category_name)
    UNION ALL
    SELECT 'raw_orders', line_no, name, value
    FROM (UNPIVOT raw_orders ON order_id, customer_id, order_status)
    UNION ALL
    SELECT 'raw_order_items', line_no, name, value
    FROM (UNPIVOT raw_order_items ON order_id, product_id, seller_id)
    UNION ALL
    SELECT 'raw_order_reviews', line_no, name, value
    FROM (UNPIVOT raw_order_reviews ON review_id, order_id)
),
numbers AS (
    SELECT 'raw_products' AS table_name, line_no, name, value
    FROM (UNPIVOT raw_products ON COLUMNS('_(g|cm)$'))
    UNION ALL
    SELECT 'raw_order_items', line_no, name, value
    FROM (UNPIVOT raw_order_items ON price, freight_value)
)
SELECT table_name, line_no, name AS column_name, 'too_long' AS fault FROM texts
WHERE length(value) > CASE
    WHEN ends_with(name, '_id') THEN 50 WHEN ends_with(name, '_prefix') THEN 10
    WHEN ends_with(name, '_state') THEN 2 WHEN name = 'order_status' THEN 30 ELSE 100 END
UNION ALL
SELECT table_name, line_no, name, 'too_large' FROM numbers
WHERE abs(value) >= if(ends_with(name, '_cm'), 1000000, 100000000)
