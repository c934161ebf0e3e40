SELECT count(*) AS total_records
FROM property_records WHERE strftime(ListingContractDate, '%Y%m') = '202602'
