WITH ${records},
ends AS (
    SELECT CountyOrParish, ListingContractDate,
           coalesce(PurchaseContractDate <= DATE '2026-03-31', false) AS has_offer,
           CASE WHEN PurchaseContractDate IS NOT NULL THEN PurchaseContractDate
                WHEN MlsStatus IS DISTINCT FROM 'Active' THEN ContractStatusChangeDate END AS ended
    FROM current_records WHERE PropertyType = 'Residential'
),
durations AS (
    SELECT CountyOrParish, has_offer,
           (if(ended <= DATE '2026-03-31', ended, DATE '2026-03-31') - ListingContractDate)::int
               AS duration_days
    FROM ends WHERE duration_days >= 0
),
steps AS (
    SELECT CountyOrParish, duration_days,
           (SELECT count(*) FROM durations o
            WHERE o.CountyOrParish IS NOT DISTINCT FROM d.CountyOrParish
              AND o.duration_days >= d.duration_days) AS at_risk,
           count(*) FILTER (has_offer) AS offers, count(*) FILTER (NOT has_offer) AS censored
    FROM durations d GROUP BY CountyOrParish, duration_days
)
SELECT *, product(1 - offers / at_risk) OVER (PARTITION BY CountyOrParish ORDER BY duration_days)
              AS share_waiting
FROM steps
