WITH ${records},
homes AS (
    SELECT *, CASE WHEN PurchaseContractDate IS NOT NULL THEN PurchaseContractDate
                   WHEN MlsStatus = 'Active' THEN NULL ELSE ContractStatusChangeDate END AS left_on
    FROM current_records WHERE PropertyType = 'Residential' AND ListingContractDate IS NOT NULL
),
offered AS (
    SELECT strftime(day, '%Y%m') AS month_label, CountyOrParish, count(*) AS on_market
    FROM generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2026-03-01', INTERVAL 1 MONTH) t(day)
    JOIN homes ON ListingContractDate <= last_day(day)
              AND (left_on IS NULL OR left_on > last_day(day))
    GROUP BY ALL
)
SELECT *, on_market / nullif(closed_sales, 0) AS months_of_supply FROM (
    SELECT *, (SELECT count(*) FROM homes h
               WHERE h.CountyOrParish IS NOT DISTINCT FROM o.CountyOrParish
                 AND MlsStatus = 'Closed' AND strftime(CloseDate, '%Y%m') = month_label)
              AS closed_sales
    FROM offered o
)
