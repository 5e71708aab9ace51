WITH keyed AS (
    SELECT 'raw_customers' AS table_name, customer_id AS key_id, NULL::INTEGER AS item_seq, line_no,
           row(*COLUMNS(* EXCLUDE line_no))::VARCHAR AS content
    FROM raw_customers
    UNION ALL
    SELECT 'raw_sellers', seller_id, NULL, line_no, row(*COLUMNS(* EXCLUDE line_no))::VARCHAR
    FROM raw_sellers
    UNION ALL
    SELECT 'raw_products', product_id, NULL, line_no, row(*COLUMNS(* EXCLUDE line_no))::VARCHAR
    FROM raw_products
    UNION ALL
    SELECT 'raw_orders', order_id, NULL, line_no, row(*COLUMNS(* EXCLUDE line_no))::VARCHAR
    FROM raw_orders
    UNION ALL
    SELECT 'raw_order_items', order_id, order_item_id, line_no,
           row(*COLUMNS(* EXCLUDE line_no))::VARCHAR
    FROM raw_order_items
    UNION ALL
    SELECT 'raw_order_reviews', review_id, NULL, line_no, row(*COLUMNS(* EXCLUDE line_no))::VARCHAR
    FROM raw_order_reviews
)
SELECT table_name, key_id, item_seq, count(*) AS row_count, min(line_no) AS first_line_no,
       count(DISTINCT content) AS versions
FROM keyed
GROUP BY table_name, key_id, item_seq
HAVING count(*) > 1 OR key_id IS NULL OR (table_name = 'raw_order_items' AND item_seq IS NULL)
