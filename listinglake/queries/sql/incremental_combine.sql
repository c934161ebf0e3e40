WITH ${rows},
arrivals AS (
    SELECT dataset,
           CASE WHEN inputs.modified_at < DATE '2025-01-01' THEN 1
                WHEN inputs.modified_at < DATE '2025-09-01' THEN 2 ELSE 3 END AS run_no,
           file_id, line_id, PropertyType = 'Residential' AS kept, ListPrice
    FROM inputs LEFT JOIN typed_rows USING (dataset, file_id)
),
runs AS (
    SELECT dataset, run_no, count(DISTINCT file_id) AS files_added, count(line_id) AS rows_read,
           count(*) FILTER (kept) AS rows_added, sum(ListPrice) FILTER (kept) AS price
    FROM (SELECT dataset, unnest([1, 2, 3, 4]) AS run_no
          FROM (VALUES ('sold'), ('listings')) d(dataset))
    LEFT JOIN arrivals USING (dataset, run_no) GROUP BY ALL
)
SELECT * EXCLUDE (price), (sum(rows_added) OVER so_far)::bigint AS history_rows,
       (sum(price) OVER so_far)::decimal(24,2) AS history_list_price
FROM runs WINDOW so_far AS (PARTITION BY dataset ORDER BY run_no)
