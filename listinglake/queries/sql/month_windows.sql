WITH ${reported_months}
SELECT *, strftime(window_start, '%Y-%m-%dT00:00:00.000Z') AS start_iso,
       strftime(window_end, '%Y-%m-%dT00:00:00.000Z') AS end_iso,
       (SELECT count(*) FROM property_records
        WHERE ListingContractDate >= window_start AND ListingContractDate < window_end)
           AS listed_records,
       (SELECT count(*) FROM property_records
        WHERE MlsStatus = 'Closed' AND CloseDate >= window_start AND CloseDate < window_end)
           AS sold_records
FROM months
