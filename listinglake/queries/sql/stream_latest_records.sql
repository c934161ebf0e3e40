WITH ${records}
SELECT ListingKey, update_id, modified_at, MlsStatus, PropertyType, ListPrice, CloseDate,
       ClosePrice, first_modified_at
FROM newest_updates
