WITH ${rows},
${records},
in_files AS (
    SELECT file_name, ListingKey, line_id,
           if(dataset = 'sold', ClosePrice, ListPrice) AS stored_price
    FROM typed_rows WHERE file_month IS NOT NULL AND ListingKey IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY file_name, ListingKey)
),
in_feed AS (
    SELECT * FROM (
        SELECT strftime(ListingContractDate, 'Listing%Y%m.csv') AS file_name, ListingKey,
               record_id, ListPrice AS feed_price
        FROM current_records
        UNION ALL
        SELECT strftime(CloseDate, 'Sold%Y%m.csv'), ListingKey, record_id, ClosePrice
        FROM current_records WHERE MlsStatus = 'Closed'
    ) SEMI JOIN inputs USING (file_name)
)
SELECT file_name, ListingKey,
       CASE WHEN line_id IS NULL THEN 'missing' WHEN record_id IS NULL THEN 'surplus'
            WHEN stored_price IS DISTINCT FROM feed_price THEN 'price_changed' END AS difference,
       stored_price, feed_price
FROM in_files FULL JOIN in_feed USING (file_name, ListingKey) WHERE difference IS NOT NULL
