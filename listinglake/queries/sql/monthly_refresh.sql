WITH fresh(dataset, file_name) AS (
    VALUES ('sold', 'Sold202602.csv'), ('listings', 'Listing202602.csv')
),
new_rows AS (
    WITH RECURSIVE ${extracted}
    SELECT dataset, file_name, true AS replaced, page_id AS row_id, PropertyType, ListPrice
    FROM fresh LEFT JOIN extracted USING (dataset)
),
old_rows AS (
    WITH ${rows}
    SELECT dataset, file_name, false AS replaced, line_id AS row_id, PropertyType, ListPrice
    FROM inputs LEFT JOIN typed_rows USING (dataset, file_name)
    WHERE file_name NOT IN (SELECT file_name FROM fresh)
)
SELECT dataset, file_name, replaced, count(row_id) AS rows_before,
       count(*) FILTER (PropertyType = 'Residential') AS rows_after,
       (sum(ListPrice) FILTER (PropertyType = 'Residential'))::decimal(24,2) AS list_price_sum
FROM (FROM new_rows UNION ALL FROM old_rows) GROUP BY ALL
