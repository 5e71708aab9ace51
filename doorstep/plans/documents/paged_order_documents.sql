WITH whole AS (
    SELECT order_id, order_status AS status, customer_unique_id,
           (SELECT list({item_seq: item_seq, product_id: product_id, seller_id: seller_id,
                         price: price, freight_value: freight_value} ORDER BY item_seq)
            FROM loaded_items i WHERE i.order_id = o.order_id) AS i,
           (SELECT list({payment_type: payment_type, payment_installments: payment_installments,
                         payment_value: payment_value} ORDER BY line_no)
            FROM raw_order_payments p WHERE p.order_id = o.order_id) AS p,
           (SELECT list({review_id: review_id, review_score: review_score,
                         comment_message: comment_message} ORDER BY review_id)
            FROM loaded_reviews r WHERE r.order_id = o.order_id) AS r
    FROM loaded_orders o JOIN loaded_customers USING (customer_id)
),
paged AS (
    SELECT *, unnest(range(0, greatest(len(i), len(p), len(r), 1), 100)) AS skipped FROM whole
)
SELECT order_id, skipped // 100 AS page, status, customer_unique_id,
       coalesce(i[skipped + 1:skipped + 100], []) AS order_items,
       coalesce(p[skipped + 1:skipped + 100], []) AS payments,
       coalesce(r[skipped + 1:skipped + 100], []) AS reviews
FROM paged
