SELECT measure, count(days) AS value_count, avg(days) AS mean_days, stddev_samp(days) AS std_days,
       min(days)::DOUBLE AS min_days, quantile_cont(days, 0.25) AS p25,
       quantile_cont(days, 0.5) AS p50, quantile_cont(days, 0.75) AS p75,
       max(days)::DOUBLE AS max_days
FROM (VALUES ('actual_days'), ('promised_days')) g(measure)
LEFT JOIN (
    SELECT 'actual_days' AS measure, days_taken AS days FROM timed_lines
    UNION ALL SELECT 'promised_days', days_promised FROM timed_lines
) USING (measure)
GROUP BY measure
