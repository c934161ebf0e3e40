WITH ${records}
SELECT record_id, ListingKey, CloseDate, MlsStatus FROM records WHERE MlsStatus = 'Closed'
