WITH RECURSIVE ${extracted}
SELECT ListingKey, CloseDate, MlsStatus, ClosePrice, LivingArea, BedroomsTotal, FireplaceYN,
       Flooring, UnparsedAddress, PostalCode, list_count([${sold_texts}])::int AS non_null_fields
FROM extracted WHERE dataset = 'sold'
