SELECT strftime(ListingContractDate, '%Y%m') AS month_label, ListingKey, ListingContractDate,
       MlsStatus, ListPrice, LivingArea, DaysOnMarket, FireplaceYN, SubdivisionName,
       UnparsedAddress, list_count([${listing_texts}])::int AS non_null_fields
FROM (SELECT ${filled_fields} FROM property_records)
WHERE ListingContractDate IS NOT NULL
