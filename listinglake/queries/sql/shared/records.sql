-- The property tables with their fields spelled as in the feed, and the usual subsets.
records AS (SELECT * FROM property_records AS r(record_id, ${sold_fields})),
updates AS (
    SELECT DISTINCT *
    FROM property_updates AS u(update_id, modified_at, received_at, ${sold_fields})
),
current_records AS (
    SELECT * FROM records WHERE ListingKey != ''
    QUALIFY record_id = max(record_id) OVER (PARTITION BY ListingKey)
),
newest_updates AS (
    SELECT *, min(modified_at) OVER (PARTITION BY ListingKey) AS first_modified_at
    FROM updates WHERE ListingKey != ''
    QUALIFY row_number() OVER (
        PARTITION BY ListingKey ORDER BY modified_at DESC, update_id DESC) = 1
),
new_states AS (
    SELECT update_id, ${sold_fields} FROM newest_updates
    UNION ALL
    SELECT NULL, ${sold_fields} FROM current_records ANTI JOIN newest_updates USING (ListingKey)
),
sales AS (
    SELECT *, year(CloseDate)::int AS close_year FROM records
    WHERE MlsStatus = 'Closed' AND PropertyType = 'Residential'
      AND CloseDate IS NOT NULL AND ClosePrice > 0
)
