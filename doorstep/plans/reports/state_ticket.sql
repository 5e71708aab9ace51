WITH states AS (
    SELECT state AS customer_state, count(DISTINCT order_id) AS orders,
           (((200 * sum(price))::BIGINT + count(*)) // (2 * count(*)) * 0.01)::DECIMAL(10, 2)
               AS mean_price
    FROM loaded_orders JOIN loaded_customers USING (customer_id) JOIN loaded_items USING (order_id)
    GROUP BY state
)
SELECT *, row_number() OVER (ORDER BY orders DESC, customer_state NULLS LAST)::INTEGER AS position
FROM states QUALIFY position <= 10
