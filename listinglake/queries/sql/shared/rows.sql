${fields},
${lines},
-- The input files' rows with all fields typed.
field_cells AS (
    SELECT line_id, field, kind, ${fitted} AS fitted
    FROM row_cells JOIN fields ON field = column_name WHERE text IS NOT NULL
),
typed_rows AS (
    SELECT input_rows.*, ${typed_fields}
    FROM input_rows LEFT JOIN (
        SELECT line_id, map_from_entries(list((field, fitted))) AS texts
        FROM field_cells GROUP BY line_id
    ) USING (line_id)
),
dated_rows AS (
    SELECT *, if(dataset = 'sold', CloseDate, ListingContractDate) AS row_date FROM typed_rows
),
history AS (SELECT * FROM dated_rows WHERE PropertyType = 'Residential')
