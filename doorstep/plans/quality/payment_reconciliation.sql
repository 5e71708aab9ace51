WITH bills AS (
    SELECT order_id, sum(price + freight_value) AS amount FROM loaded_items GROUP BY order_id
),
compared AS (
    SELECT order_id,
           CASE WHEN customer_id IS NULL THEN 'unknown_order'
                WHEN payment_value IS NULL THEN 'no_payment'
                WHEN amount IS NULL THEN 'no_items'
                WHEN payment_value > amount THEN 'overpaid'
                WHEN payment_value < amount THEN 'underpaid' END AS finding,
           coalesce(amount, 0)::DECIMAL(22, 2) AS billed, coalesce(payment_value, 0) AS paid
    FROM loaded_orders LEFT JOIN bills USING (order_id) FULL JOIN payments USING (order_id)
)
SELECT *, (paid - billed)::DECIMAL(22, 2) AS difference FROM compared WHERE finding IS NOT NULL
