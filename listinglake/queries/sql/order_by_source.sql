WITH ${rows}
SELECT dataset,
       row_number() OVER (PARTITION BY dataset ORDER BY stacked_index) - 1 AS output_index,
       stacked_index, file_name, file_row, ListingKey
FROM (
    SELECT dataset, file_name, ListingKey, PropertyType,
           row_number() OVER (PARTITION BY dataset ORDER BY file_name, line_id) - 1
               AS stacked_index,
           row_number() OVER (PARTITION BY file_name ORDER BY line_id) AS file_row
    FROM typed_rows
) WHERE PropertyType = 'Residential'
