WITH ${records}
SELECT record_id, ListingKey, CloseDate, MlsStatus
FROM records WHERE strftime(CloseDate, '%Y%m') = '202602'
