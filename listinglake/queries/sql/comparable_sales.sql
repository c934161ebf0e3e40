WITH ${records},
homes AS MATERIALIZED (
    SELECT * FROM current_records
    WHERE PropertyType = 'Residential' AND Latitude BETWEEN -90 AND 90
      AND Longitude BETWEEN -180 AND 180 AND (Latitude != 0 OR Longitude != 0)
),
pairs AS (
    SELECT s.record_id, c.record_id AS comp_record_id, c.ClosePrice AS comp_price,
           floor(0.5 + 2 * 6371000 * asin(least(1, sqrt(
               sin(radians(c.Latitude - s.Latitude) / 2) ** 2
               + cos(radians(s.Latitude)) * cos(radians(c.Latitude))
                 * sin(radians(c.Longitude - s.Longitude) / 2) ** 2))))::int AS distance_m
    FROM homes s JOIN homes c USING (PropertySubType)
    WHERE c.record_id != s.record_id AND c.MlsStatus = 'Closed' AND c.ClosePrice > 0
      AND s.ListingContractDate - c.CloseDate BETWEEN 1 AND 180
)
SELECT record_id,
       row_number() OVER (PARTITION BY record_id ORDER BY distance_m, comp_record_id)::int
           AS comp_rank,
       comp_record_id, distance_m, comp_price
FROM pairs WHERE distance_m <= 2000 QUALIFY comp_rank <= 5
