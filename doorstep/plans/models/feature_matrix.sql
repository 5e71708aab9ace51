SELECT order_id, late, promised_days::DOUBLE AS promised_days, weight_g, volume_cm3, payment_value,
       payment_installments::DOUBLE AS payment_installments, review_score::DOUBLE AS review_score,
       a.code::DOUBLE AS category_code, b.code::DOUBLE AS customer_state_code,
       c.code::DOUBLE AS seller_state_code, d.code::DOUBLE AS payment_type_code
FROM features
JOIN codes a ON a.feature = 'category' AND a.value = category
JOIN codes b ON b.feature = 'customer_state' AND b.value = coalesce(customer_state, 'None')
JOIN codes c ON c.feature = 'seller_state' AND c.value = coalesce(seller_state, 'None')
JOIN codes d ON d.feature = 'payment_type' AND d.value = payment_type
