WITH firsts AS (
    FROM records WHERE purchase_timestamp IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_unique_id ORDER BY purchase_timestamp, order_id
    ) = 1
),
people AS (
    SELECT f.late = 1 AS late, review_score, EXISTS (
        FROM loaded_orders o JOIN loaded_customers c USING (customer_id)
        WHERE c.customer_unique_id = f.customer_unique_id AND o.order_id <> f.order_id
          AND o.purchase_timestamp > f.customer_delivery_timestamp
    ) AS came_back
    FROM firsts f
)
SELECT late, review_score, count(*) AS buyers, count(*) FILTER (came_back) AS returned,
       returned / buyers AS return_rate
FROM people GROUP BY late, review_score
