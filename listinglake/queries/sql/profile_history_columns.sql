WITH ${rows},
layouts AS (
    SELECT unnest(if(in_listings, ['sold', 'listings'], ['sold'])) AS dataset, field FROM fields
),
kept_values AS (
    SELECT dataset, field, fitted,
           if(kind IN ('string', 'date', 'boolean'), NULL, try_cast(fitted AS double)) AS number
    FROM field_cells JOIN history USING (line_id)
),
sizes AS (SELECT dataset, count(*) AS size FROM history GROUP BY dataset)
SELECT dataset, field AS column_name, coalesce(size, 0) - count(fitted) AS null_count,
       (size - count(fitted)) / size AS null_share, count(DISTINCT fitted) AS distinct_count,
       min(number) AS min_value, max(number) AS max_value, avg(number) AS mean_value
FROM layouts LEFT JOIN sizes USING (dataset) LEFT JOIN kept_values USING (dataset, field)
GROUP BY dataset, field, size
