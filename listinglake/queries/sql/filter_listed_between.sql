WITH ${records}
SELECT record_id, ListingKey, ListingContractDate, MlsStatus
FROM records WHERE strftime(ListingContractDate, '%Y%m') = '202602'
