WITH written AS (SELECT ${read_back_fields} FROM property_records),
members AS (
    SELECT 'listings' AS dataset, * FROM written WHERE ListingContractDate IS NOT NULL
    UNION ALL
    SELECT 'sold', * FROM written WHERE MlsStatus = 'Closed' AND CloseDate IS NOT NULL
),
combined AS (
    SELECT if(COLUMNS('(.*)')::text IN ${markers}, NULL, COLUMNS('(.*)')) AS '\1' FROM members
)
SELECT dataset, ListingKey, ListingContractDate, CloseDate, MlsStatus, PropertyType, ListPrice,
       LivingArea, SubdivisionName, UnparsedAddress,
       list_count([${listing_texts}])::int AS non_null_fields
FROM combined WHERE PropertyType = 'Residential'
