SELECT if(bound = 120, '120+', bound::VARCHAR) AS bucket, count(*) AS orders,
       row_number() OVER (ORDER BY bound)::INTEGER AS position
FROM records
ASOF JOIN (SELECT unnest([0, 5, 10, 15, 20, 30, 60, 120]) AS bound) ON actual_days >= bound
GROUP BY bound
