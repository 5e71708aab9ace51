SELECT CASE WHEN carrier_delivery_timestamp > shipping_limit THEN 'missed'
            WHEN carrier_delivery_timestamp <= shipping_limit THEN 'met'
            ELSE 'unknown' END AS handover,
       count(*) AS orders, count(*) FILTER (late = 1) AS late_orders, avg(late) AS late_rate,
       late_orders / (SELECT nullif(sum(late), 0) FROM records) AS share_of_late
FROM records JOIN loaded_orders USING (order_id) JOIN loaded_items USING (order_id, item_seq)
GROUP BY handover
