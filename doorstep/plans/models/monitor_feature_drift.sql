WITH dated AS (
    SELECT f.*, strftime(purchase_timestamp, '%Y-%m') AS month
    FROM features f JOIN records USING (order_id) WHERE purchase_timestamp IS NOT NULL
), cells AS (
    SELECT month, feature, number, NULL AS text
    FROM (
        SELECT month, promised_days::DOUBLE AS promised_days, weight_g, volume_cm3, payment_value,
               payment_installments::DOUBLE AS payment_installments
        FROM dated
    ) UNPIVOT (number FOR feature IN (COLUMNS(* EXCLUDE month)))
    UNION ALL
    SELECT month, feature, NULL, text
    FROM (
        SELECT month, category, customer_state, seller_state, payment_type, late::VARCHAR AS late
        FROM dated
    ) UNPIVOT INCLUDE NULLS (text FOR feature IN (COLUMNS(* EXCLUDE month)))
), sides AS (
    SELECT purchase_month, feature, number, text,
           count(*) FILTER (month = purchase_month) AS own,
           count(*) FILTER (month < purchase_month) AS earlier
    FROM cells JOIN (SELECT DISTINCT month AS purchase_month FROM dated) ON month <= purchase_month
    GROUP BY ALL
), gaps AS (
    SELECT purchase_month, feature, number,
           (sum(own) OVER whole)::BIGINT AS orders,
           (sum(earlier) OVER whole)::BIGINT AS baseline_orders,
           abs(own / orders - earlier / baseline_orders) AS at_value,
           abs(sum(own) OVER below / orders - sum(earlier) OVER below / baseline_orders) AS up_to
    FROM sides
    WINDOW whole AS (PARTITION BY purchase_month, feature),
           below AS (PARTITION BY purchase_month, feature ORDER BY number)
)
SELECT purchase_month, feature, orders, baseline_orders,
       if(count(number) > 0, max(up_to), sum(at_value) / 2) AS distance
FROM gaps WHERE baseline_orders > 0 GROUP BY ALL
