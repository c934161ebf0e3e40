WITH ${rows}
SELECT ListingKey, ListingContractDate, MlsStatus, PropertyType, ListPrice, LivingArea,
       DaysOnMarket, FireplaceYN, UnparsedAddress, PostalCode,
       list_count([${listing_texts}])::int AS non_null_fields
FROM history WHERE dataset = 'listings'
