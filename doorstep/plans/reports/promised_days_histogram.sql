-- Bounds are counted in half days, so that a widened range stays whole.
WITH ranges AS (
    SELECT late, if(min(promised_days) = max(promised_days), 1, 0) AS margin,
           2 * min(promised_days) - margin AS low, 2 * max(promised_days) + margin AS high
    FROM records GROUP BY late
),
bins AS (SELECT *, unnest(range(20))::INTEGER AS bin FROM ranges)
SELECT late, bin, (low + bin * (high - low) / 20) / 2 AS bin_start,
       (low + (bin + 1) * (high - low) / 20) / 2 AS bin_end,
       (SELECT count(*) FROM records r
        WHERE r.late = b.late AND 20 * (2 * promised_days - low) >= bin * (high - low)
          AND (bin = 19 OR 20 * (2 * promised_days - low) < (bin + 1) * (high - low))) AS orders
FROM bins b
