WITH ${rows}
SELECT dataset, ListingKey, file_name, line_id, MlsStatus, ListPrice, CloseDate, ClosePrice,
       count(*) OVER (PARTITION BY dataset, ListingKey) AS versions
FROM typed_rows WHERE ListingKey IS NOT NULL
QUALIFY PropertyType = 'Residential' AND row_number() OVER (
    PARTITION BY dataset, ListingKey ORDER BY modified_at DESC, file_name DESC, line_id DESC) = 1
