WITH ${records}
SELECT record_id, ListingKey, PropertyType, PropertySubType
FROM records WHERE PropertyType = 'Residential'
