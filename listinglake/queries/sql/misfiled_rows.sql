WITH ${rows}
SELECT line_id, file_name, ListingKey, row_date,
       CASE WHEN row_date IS NULL THEN 'no_date'
            WHEN strftime(row_date, '%Y%m') != file_month THEN 'other_month'
            WHEN dataset = 'sold' AND MlsStatus IS DISTINCT FROM 'Closed' THEN 'not_closed'
       END AS reason
FROM dated_rows WHERE file_month IS NOT NULL AND reason IS NOT NULL
