WITH RECURSIVE ${extracted}
SELECT ListingKey, ListingContractDate, MlsStatus, PropertyType, ListPrice, LivingArea,
       BedroomsTotal, FireplaceYN, UnparsedAddress, PostalCode,
       list_count([${listing_texts}])::int AS non_null_fields
FROM extracted WHERE dataset = 'listings'
