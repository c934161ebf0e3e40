WITH ${rows},
last_rows AS (
    SELECT * FROM history WHERE ListingKey IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY dataset, ListingKey ORDER BY file_name DESC, line_id DESC) = 1
)
SELECT l.ListingKey, l.ListingContractDate, l.ListPrice, s.line_id IS NOT NULL AS was_sold,
       s.CloseDate, s.ClosePrice, (s.CloseDate - l.ListingContractDate)::int AS days_to_close,
       if(l.ListPrice > 0, s.ClosePrice::double / l.ListPrice::double, NULL) AS price_ratio
FROM last_rows l LEFT JOIN last_rows s ON s.ListingKey = l.ListingKey AND s.dataset = 'sold'
WHERE l.dataset = 'listings'
