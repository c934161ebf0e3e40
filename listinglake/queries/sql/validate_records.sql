SELECT record_id, rule_name FROM (
    SELECT record_id,
           coalesce(ListingKey, '') = '' AS no_key,
           ListingKey != '' AND record_id < max(record_id) OVER (PARTITION BY ListingKey)
               AS repeated_key,
           ListingContractDate IS NULL AS no_listing_date,
           MlsStatus = 'Closed' AND (CloseDate IS NULL OR ClosePrice IS NULL) AS closed_incomplete,
           PurchaseContractDate < ListingContractDate OR CloseDate < PurchaseContractDate
               OR CloseDate < ListingContractDate AS date_order,
           least(ListPrice, ClosePrice) <= 0 AS bad_price,
           LivingArea <= 0 OR NOT isfinite(LivingArea) AS bad_area,
           least(DaysOnMarket, BedroomsTotal, BathroomsTotalInteger) < 0 AS negative_count,
           Latitude NOT BETWEEN -90 AND 90 OR Longitude NOT BETWEEN -180 AND 180
               OR (Latitude = 0 AND Longitude = 0) AS bad_coordinates
    FROM property_records
) UNPIVOT (is_broken FOR rule_name IN (COLUMNS(* EXCLUDE (record_id))))
WHERE is_broken
