WITH ${rows}
SELECT ListingKey, CloseDate, PropertyType, ClosePrice, LivingArea, BedroomsTotal, ViewYN,
       SubdivisionName, UnparsedAddress, PostalCode,
       list_count([${sold_texts}])::int AS non_null_fields
FROM history WHERE dataset = 'sold'
