WITH ${rows}
SELECT dataset, count(line_id) AS rows_before,
       count(*) FILTER (PropertyType = 'Residential') AS rows_after
FROM (VALUES ('sold'), ('listings')) d(dataset) LEFT JOIN typed_rows USING (dataset) GROUP BY ALL
