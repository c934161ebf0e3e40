WITH ${rows},
zoned AS (
    SELECT line_id, file_name, ListingKey, Latitude, Longitude,
           if(regexp_full_match(PostalCode[:5], '[0-9]{5}'), PostalCode[:5], NULL) AS zone,
           coalesce(Latitude BETWEEN -90 AND 90 AND Longitude BETWEEN -180 AND 180
                    AND (Latitude != 0 OR Longitude != 0), false) AS located
    FROM typed_rows
),
zones AS (
    SELECT zone, count(*) AS n, median(Latitude) AS lat, median(Longitude) AS lon
    FROM zoned WHERE located GROUP BY zone
)
SELECT line_id, file_name, ListingKey, coalesce(n, 0) AS source_rows,
       lat AS Latitude, lon AS Longitude
FROM zoned LEFT JOIN zones USING (zone) WHERE NOT located
