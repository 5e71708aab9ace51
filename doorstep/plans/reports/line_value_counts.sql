WITH counts AS (
    SELECT 'payment_type' AS column_name, payment_type AS value, count(*) AS line_count
    FROM cleaned_lines GROUP BY payment_type
    UNION ALL SELECT 'late', late::VARCHAR, count(*) FROM cleaned_lines GROUP BY late
    UNION ALL
    SELECT 'category_name', category_name, count(*) FROM cleaned_lines GROUP BY category_name
)
SELECT *, line_count / (SELECT count(*) FROM cleaned_lines) AS share,
       row_number() OVER (PARTITION BY column_name ORDER BY line_count DESC, value)::INTEGER
           AS position
FROM counts QUALIFY column_name <> 'category_name' OR position <= 5
