SELECT 'raw_order_items' AS table_name, line_no, 'price' AS column_name, price AS bad_value
FROM raw_order_items WHERE price < 0
UNION ALL
SELECT 'raw_order_items', line_no, 'freight_value', freight_value
FROM raw_order_items WHERE freight_value < 0
UNION ALL
SELECT 'raw_order_reviews', line_no, 'review_score', review_score::DECIMAL(12, 2)
FROM raw_order_reviews WHERE review_score NOT BETWEEN 1 AND 5
