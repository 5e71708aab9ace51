WITH split AS (
    SELECT line_no,
           CASE WHEN regexp_full_match(csv_text || ',', '(("([^"]|"")*"|[^,"]*),){8}') THEN [
               if(f[1] = '"', replace(f[2:-2], '""', '"'), f)
               FOR f IN regexp_extract_all(csv_text || ',', '("([^"]|"")*"|[^,"]*),', 1)
           ] END AS unquoted
    FROM order_csv_lines WHERE csv_text <> '' AND NOT starts_with(csv_text, 'order_id,')
),
texts AS (
    SELECT line_no, [
        if(f IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'), NULL, f)
        FOR f IN unquoted
    ] AS fields
    FROM split
),
parsed AS (
    SELECT *, [
        if(regexp_full_match(f, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
           AND f[1:4] <> '0000', try_cast(f AS TIMESTAMP), NULL)
        FOR f IN fields[4:8]
    ] AS times
    FROM texts
)
SELECT line_no,
       CASE WHEN fields IS NULL THEN 'malformed'
            WHEN list_count(times) < list_count(fields[4:8]) THEN 'bad_time'
            WHEN fields[1] IS NULL THEN 'null_key'
            ELSE 'ok' END AS verdict,
       fields[1] AS order_id, fields[2] AS customer_id, fields[3] AS order_status,
       times[1] AS purchase_timestamp, times[2] AS approved_at,
       times[3] AS carrier_delivery_timestamp, times[4] AS customer_delivery_timestamp,
       times[5] AS estimated_delivery_date
FROM parsed
