WITH declared(table_name, columns) AS (VALUES
    ('customers', 'customer_id customer_unique_id zip_code city state'),
    ('sellers', 'seller_id zip_code city state'),
    ('products', 'product_id category_name name_length:int description_length:int photos_qty:int '
        || 'weight_g:decimal(10,2) length_cm:decimal(8,2) height_cm:decimal(8,2) '
        || 'width_cm:decimal(8,2)'),
    ('orders', 'order_id customer_id order_status purchase_timestamp:timestamp_ntz '
        || 'approved_at:timestamp_ntz carrier_delivery_timestamp:timestamp_ntz '
        || 'customer_delivery_timestamp:timestamp_ntz estimated_delivery_date:timestamp_ntz'),
    ('order_items', 'order_id item_seq:int product_id seller_id shipping_limit:timestamp_ntz '
        || 'price:decimal(10,2) freight_value:decimal(10,2)'),
    ('order_reviews', 'review_id order_id review_score:int comment_title comment_message '
        || 'creation_date:timestamp_ntz answer_timestamp:timestamp_ntz')
), columns AS (
    SELECT table_name, split_part(entry, ':', 1) AS column_name, position::INTEGER AS position,
           coalesce(nullif(split_part(entry, ':', 2), ''), 'string') AS data_type
    FROM (
        SELECT table_name, unnest(string_split(columns, ' ')) AS entry,
               generate_subscripts(string_split(columns, ' '), 1) AS position
        FROM declared
    )
), all_rows AS (
    SELECT 'customers' AS table_name, COLUMNS(*)::VARCHAR FROM loaded_customers
    UNION ALL BY NAME SELECT 'sellers' AS table_name, COLUMNS(*)::VARCHAR FROM loaded_sellers
    UNION ALL BY NAME SELECT 'products' AS table_name, COLUMNS(*)::VARCHAR FROM loaded_products
    UNION ALL BY NAME SELECT 'orders' AS table_name, COLUMNS(*)::VARCHAR FROM loaded_orders
    UNION ALL BY NAME SELECT 'order_items' AS table_name, COLUMNS(*)::VARCHAR FROM loaded_items
    UNION ALL BY NAME SELECT 'order_reviews' AS table_name, COLUMNS(*)::VARCHAR FROM loaded_reviews
), counts AS (
    SELECT table_name, column_name, count(*) AS total, count(value) AS filled,
           count(DISTINCT value) AS different
    FROM all_rows UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE table_name)))
    GROUP BY ALL
)
SELECT table_name, column_name, position, data_type, coalesce(total, 0) AS row_count,
       coalesce(total - filled, 0) AS null_count, coalesce(different, 0) AS distinct_count
FROM columns LEFT JOIN counts USING (table_name, column_name)
