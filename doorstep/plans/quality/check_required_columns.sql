WITH counts AS (
    SELECT 'raw_customers' AS table_name, count(*) AS row_count,
           ['customer_id', 'customer_unique_id'] AS names,
           [count(customer_id), count(customer_unique_id)] AS filled
    FROM raw_customers
    UNION ALL
    SELECT 'raw_sellers', count(*), ['seller_id'], [count(seller_id)] FROM raw_sellers
    UNION ALL
    SELECT 'raw_products', count(*), ['product_id'], [count(product_id)] FROM raw_products
    UNION ALL
    SELECT 'raw_orders', count(*), ['order_id', 'customer_id'],
           [count(order_id), count(customer_id)]
    FROM raw_orders
    UNION ALL
    SELECT 'raw_order_items', count(*),
           ['order_id', 'order_item_id', 'product_id', 'seller_id', 'price', 'freight_value'],
           [count(order_id), count(order_item_id), count(product_id), count(seller_id),
            count(price), count(freight_value)]
    FROM raw_order_items
    UNION ALL
    SELECT 'raw_order_reviews', count(*), ['review_id', 'order_id'],
           [count(review_id), count(order_id)]
    FROM raw_order_reviews
)
SELECT *, null_count = 0 AS passed
FROM (
    SELECT table_name, unnest(names) AS column_name, row_count,
           row_count - unnest(filled) AS null_count
    FROM counts
)
