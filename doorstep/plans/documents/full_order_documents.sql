SELECT order_id, order_status AS status, customer_unique_id,
       coalesce((
           SELECT list({item_seq: item_seq, product_id: product_id, seller_id: seller_id,
                        price: price, freight_value: freight_value} ORDER BY item_seq)
           FROM loaded_items i WHERE i.order_id = o.order_id
       ), []) AS order_items,
       coalesce((
           SELECT list({payment_type: payment_type, payment_installments: payment_installments,
                        payment_value: payment_value} ORDER BY line_no)
           FROM raw_order_payments p WHERE p.order_id = o.order_id
       ), []) AS payments,
       coalesce((
           SELECT list({review_id: review_id, review_score: review_score,
                        comment_message: comment_message} ORDER BY review_id)
           FROM loaded_reviews r WHERE r.order_id = o.order_id
       ), []) AS reviews
FROM loaded_orders o JOIN loaded_customers USING (customer_id)
