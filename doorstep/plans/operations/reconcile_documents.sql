-- `later_documents` are the documents after the change feed.
WITH sides AS (
    SELECT true AS is_stored, * FROM order_documents
    UNION ALL
    SELECT false, * FROM later_documents
), texts AS (
    SELECT is_stored, order_id AS id, order_id, status, purchased_at,
           customer.id AS "customer.id", customer.city AS "customer.city",
           customer.state AS "customer.state",
           seller.id AS "seller.id", seller.city AS "seller.city", seller.state AS "seller.state",
           product.id AS "product.id", product.category AS "product.category",
           regexp_replace(product.weight_g::VARCHAR, '\.0$', '') AS "product.weight_g",
           regexp_replace(product.volume_cm3::VARCHAR::DECIMAL(38, 18)::VARCHAR, '\.?0+$', '')
               AS "product.volume_cm3",
           payment.type AS "payment.type",
           regexp_replace(payment.value::VARCHAR, '\.0$', '') AS "payment.value",
           payment.installments::VARCHAR AS "payment.installments",
           delivery.promised_days::VARCHAR AS "delivery.promised_days",
           delivery.actual_days::VARCHAR AS "delivery.actual_days",
           delivery.late::VARCHAR AS "delivery.late",
           review.score::VARCHAR AS "review.score", review.title AS "review.title",
           review.text AS "review.text"
    FROM sides
), compared AS (
    SELECT id AS order_id, field,
           CASE WHEN count(*) = 2 THEN 'differs' WHEN bool_or(is_stored) THEN 'surplus'
                ELSE 'missing' END AS finding,
           any_value(value) FILTER (is_stored) AS stored_value,
           any_value(value) FILTER (NOT is_stored) AS expected_value
    FROM texts UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE (is_stored, id))))
    GROUP BY id, field
)
FROM compared
WHERE if(finding = 'differs', stored_value IS DISTINCT FROM expected_value, field = 'order_id')
