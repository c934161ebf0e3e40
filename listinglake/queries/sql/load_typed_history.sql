WITH ${rows},
unfit AS (
    SELECT line_id, string_agg(field, ',' ORDER BY field) AS unfit_fields
    FROM field_cells WHERE fitted IS NULL GROUP BY line_id
)
SELECT line_id, dataset, if(unfit_fields IS NULL, 'loaded', 'unfit') AS verdict, unfit_fields,
       if(unfit_fields IS NULL, coalesce(strftime(row_date, '%Y%m'), 'unknown'), NULL)
           AS month_label
FROM dated_rows LEFT JOIN unfit USING (line_id)
UNION ALL
SELECT line_id, dataset, 'broken', NULL, NULL
FROM file_lines JOIN inputs USING (file_id) WHERE line_kind = 'broken'
