SELECT strftime(CloseDate, '%Y%m') AS month_label, ListingKey, CloseDate, MlsStatus, ClosePrice,
       LivingArea, DaysOnMarket, FireplaceYN, SubdivisionName, UnparsedAddress,
       list_count([${sold_texts}])::int AS non_null_fields
FROM (SELECT ${filled_fields} FROM property_records)
WHERE MlsStatus = 'Closed' AND CloseDate IS NOT NULL
