-- The relations that the queries' SQL builds on, from the raw exports up to the documents.
WITH
first_customers AS (
    FROM raw_customers WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY line_no) = 1
),
loaded_customers AS (
    SELECT customer_id, customer_unique_id, customer_zip_code_prefix AS zip_code,
           customer_city AS city, customer_state AS state
    FROM first_customers
    WHERE length(customer_id) <= 50 AND length(customer_unique_id) <= 50
      AND coalesce(length(customer_zip_code_prefix), 0) <= 10
      AND coalesce(length(customer_city), 0) <= 100 AND coalesce(length(customer_state), 0) <= 2
),
first_sellers AS (
    FROM raw_sellers WHERE seller_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY seller_id ORDER BY line_no) = 1
),
loaded_sellers AS (
    SELECT seller_id, seller_zip_code_prefix AS zip_code, seller_city AS city, seller_state AS state
    FROM first_sellers
    WHERE length(seller_id) <= 50 AND coalesce(length(seller_zip_code_prefix), 0) <= 10
      AND coalesce(length(seller_city), 0) <= 100 AND coalesce(length(seller_state), 0) <= 2
),
first_products AS (
    FROM raw_products WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY line_no) = 1
),
loaded_products AS (
    SELECT product_id, product_category_name AS category_name, product_name_lenght AS name_length,
           product_description_lenght AS description_length, product_photos_qty AS photos_qty,
           try_cast(product_weight_g AS DECIMAL(10, 2)) AS weight_g,
           try_cast(product_length_cm AS DECIMAL(8, 2)) AS length_cm,
           try_cast(product_height_cm AS DECIMAL(8, 2)) AS height_cm,
           try_cast(product_width_cm AS DECIMAL(8, 2)) AS width_cm
    FROM first_products
    WHERE length(product_id) <= 50 AND coalesce(length(product_category_name), 0) <= 100
      AND coalesce(abs(product_weight_g), 0) < 100000000
      AND coalesce(abs(product_length_cm), 0) < 1000000
      AND coalesce(abs(product_height_cm), 0) < 1000000
      AND coalesce(abs(product_width_cm), 0) < 1000000
),
first_orders AS (
    FROM raw_orders WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY line_no) = 1
),
exported_orders AS (
    SELECT order_id, customer_id, order_status, order_purchase_timestamp AS purchase_timestamp,
           order_approved_at AS approved_at,
           order_delivered_carrier_date AS carrier_delivery_timestamp,
           order_delivered_customer_date AS customer_delivery_timestamp,
           order_estimated_delivery_date AS estimated_delivery_date
    FROM first_orders
    WHERE customer_id IN (SELECT customer_id FROM loaded_customers)
      AND length(order_id) <= 50 AND coalesce(length(order_status), 0) <= 30
),
updates AS (
    SELECT DISTINCT order_id, customer_id, order_status,
           order_purchase_timestamp AS purchase_timestamp, order_approved_at AS approved_at,
           order_delivered_carrier_date AS carrier_delivery_timestamp,
           order_delivered_customer_date AS customer_delivery_timestamp,
           order_estimated_delivery_date AS estimated_delivery_date, update_id, changed_at
    FROM order_updates
),
updated_orders AS (
    SELECT * EXCLUDE (update_id, changed_at) FROM updates
    WHERE customer_id IN (SELECT customer_id FROM loaded_customers)
      AND length(order_id) <= 50 AND coalesce(length(order_status), 0) <= 30
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, update_id DESC) = 1
),
merged_orders AS (
    FROM updated_orders
    UNION ALL
    FROM exported_orders WHERE order_id NOT IN (SELECT order_id FROM updated_orders)
),
-- Either exported_orders, or merged_orders for the state after the change feed.
loaded_orders AS (FROM $orders),
first_items AS (
    FROM raw_order_items
    WHERE order_item_id IS NOT NULL AND order_id IN (SELECT order_id FROM loaded_orders)
      AND product_id IN (SELECT product_id FROM loaded_products)
      AND seller_id IN (SELECT seller_id FROM loaded_sellers)
    QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY line_no) = 1
),
loaded_items AS (
    SELECT order_id, order_item_id AS item_seq, product_id, seller_id,
           shipping_limit_date AS shipping_limit, try_cast(i.price AS DECIMAL(10, 2)) AS price,
           try_cast(i.freight_value AS DECIMAL(10, 2)) AS freight_value
    FROM first_items i
    WHERE i.price >= 0 AND i.price < 100000000
      AND i.freight_value >= 0 AND i.freight_value < 100000000
),
first_reviews AS (
    FROM raw_order_reviews WHERE review_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY line_no) = 1
),
loaded_reviews AS (
    SELECT review_id, order_id, review_score, review_comment_title AS comment_title,
           review_comment_message AS comment_message, review_creation_date AS creation_date,
           review_answer_timestamp AS answer_timestamp
    FROM first_reviews
    WHERE order_id IN (SELECT order_id FROM loaded_orders)
      AND length(review_id) <= 50 AND coalesce(review_score, 1) BETWEEN 1 AND 5
),
payments AS (
    SELECT order_id,
           first(payment_type ORDER BY line_no) FILTER (payment_type IS NOT NULL) AS payment_type,
           max(payment_installments) AS payment_installments,
           coalesce(sum(payment_value), 0)::DECIMAL(22, 2) AS payment_value, count(*) AS payments
    FROM raw_order_payments WHERE order_id IS NOT NULL GROUP BY order_id
),
lines AS (
    SELECT order_id, item_seq, review_id, order_status, purchase_timestamp,
           customer_delivery_timestamp, estimated_delivery_date, customer_unique_id,
           c.city AS customer_city, c.state AS customer_state, seller_id, s.city AS seller_city,
           s.state AS seller_state, product_id, category_name, weight_g,
           (length_cm::DECIMAL(20, 2) * height_cm * width_cm)::DECIMAL(26, 6) AS volume_cm3,
           price, freight_value, review_score, comment_title, comment_message
    FROM loaded_orders
    JOIN loaded_customers c USING (customer_id)
    JOIN loaded_items USING (order_id)
    JOIN loaded_products USING (product_id)
    JOIN loaded_sellers s USING (seller_id)
    LEFT JOIN loaded_reviews USING (order_id)
),
delivered_lines AS (
    SELECT * REPLACE (
        coalesce(weight_g, 0)::DECIMAL(10, 2) AS weight_g, coalesce(volume_cm3, 0) AS volume_cm3
    )
    FROM lines WHERE order_status = 'delivered' AND customer_delivery_timestamp IS NOT NULL
),
timed_lines AS (
    SELECT *,
           floor((epoch_us(customer_delivery_timestamp) - epoch_us(purchase_timestamp)) / 86400e6)
               ::INTEGER AS days_taken,
           floor((epoch_us(estimated_delivery_date) - epoch_us(purchase_timestamp)) / 86400e6)
               ::INTEGER AS days_promised
    FROM delivered_lines
),
categories AS (
    SELECT product_id, category_name,
           coalesce(translate(regexp_replace(lower(category_name),
               '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$$', '', 'g'), ' óéáü', '_oeau'),
               'sin_categoria') AS category
    FROM loaded_products
),
cleaned_lines AS (
    SELECT l.* EXCLUDE (days_taken, days_promised) REPLACE (
               category AS category_name,
               greatest(weight_g, 0)::DECIMAL(10, 2) AS weight_g,
               greatest(volume_cm3, 0) AS volume_cm3,
               coalesce(review_score, 0) AS review_score,
               coalesce(comment_title, 'sin_reseña') AS comment_title,
               coalesce(comment_message, '') AS comment_message),
           coalesce(payment_type, 'unknown') AS payment_type,
           coalesce(payment_installments, 1) AS payment_installments,
           coalesce(payment_value, 0) AS payment_value,
           greatest(days_taken, 0) AS actual_days, greatest(days_promised, 1) AS promised_days,
           coalesce(customer_delivery_timestamp > estimated_delivery_date, false)::INTEGER AS late
    FROM timed_lines l JOIN categories USING (product_id) LEFT JOIN payments USING (order_id)
),
records AS (
    FROM cleaned_lines
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY item_seq, review_id) = 1
),
order_documents AS (
    SELECT order_id, order_status AS status,
           strftime(purchase_timestamp, '%Y-%m-%d %H:%M:%S') AS purchased_at,
           {id: customer_unique_id, city: customer_city, state: customer_state} AS customer,
           {id: seller_id, city: seller_city, state: seller_state} AS seller,
           {id: product_id, category: category_name, weight_g: weight_g::DOUBLE,
            volume_cm3: volume_cm3::DOUBLE} AS product,
           {type: payment_type, value: payment_value::DOUBLE,
            installments: coalesce(nullif(payment_installments, 0), 1)} AS payment,
           {promised_days: promised_days, actual_days: actual_days, late: late = 1} AS delivery,
           {score: review_score, title: comment_title, text: comment_message} AS review
    FROM records
),
features AS (
    SELECT order_id, late, promised_days, actual_days, category_name AS category,
           weight_g::DOUBLE AS weight_g, volume_cm3::DOUBLE AS volume_cm3, customer_state,
           seller_state, payment_type, payment_value::DOUBLE AS payment_value,
           coalesce(nullif(payment_installments, 0), 1) AS payment_installments, review_score
    FROM records
),
codes AS (
    SELECT feature, value,
           (row_number() OVER (PARTITION BY feature ORDER BY value) - 1)::INTEGER AS code,
           count(*) AS orders
    FROM (
        SELECT 'category' AS feature, category AS value FROM features
        UNION ALL SELECT 'customer_state', coalesce(customer_state, 'None') FROM features
        UNION ALL SELECT 'seller_state', coalesce(seller_state, 'None') FROM features
        UNION ALL SELECT 'payment_type', payment_type FROM features
    )
    GROUP BY feature, value
)
