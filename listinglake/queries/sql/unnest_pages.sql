WITH ${replies},
${page_records}
SELECT page_id, record_no, ListingKey, CloseDate, ClosePrice, LivingArea, BedroomsTotal,
       FireplaceYN, Flooring, UnparsedAddress, list_count([${sold_texts}])::int AS non_null_fields
FROM page_records
