SELECT if(bound = 90, '90+', bound::VARCHAR) AS bucket, count(*) AS orders,
       row_number() OVER (ORDER BY bound)::INTEGER AS position
FROM records
ASOF JOIN (SELECT unnest([0, 7, 14, 21, 30, 60, 90]) AS bound) ON actual_days >= bound
GROUP BY bound
