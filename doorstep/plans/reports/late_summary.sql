SELECT *, 100 * late_count / nullif(total, 0) AS late_pct
FROM (
    SELECT 'lines' AS grain, count(*) AS total, count(*) FILTER (late = 1) AS late_count
    FROM cleaned_lines
    UNION ALL
    SELECT 'documents', count(*), count(*) FILTER (late = 1) FROM records
)
