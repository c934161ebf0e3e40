WITH ${rows}
SELECT file_name, dataset, count(*) AS rows_before, count(*) FILTER (kept) AS rows_after,
       (sum(ListPrice) FILTER (kept))::decimal(24,2) AS list_price_sum,
       max(ListingContractDate) FILTER (kept) AS last_listed
FROM (SELECT *, PropertyType = 'Residential' AS kept FROM typed_rows) GROUP BY ALL
