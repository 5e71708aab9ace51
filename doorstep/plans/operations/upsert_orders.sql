SELECT m.*,
       CASE WHEN e.order_id IS NULL THEN 'inserted'
            WHEN m IS DISTINCT FROM e THEN 'updated'
            ELSE 'unchanged' END AS action
FROM merged_orders m LEFT JOIN exported_orders e ON e.order_id = m.order_id
