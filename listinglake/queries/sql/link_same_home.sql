WITH RECURSIVE traits AS (
    SELECT record_id, nullif(ListingKey, '') AS key, ${address} AS address,
           CASE WHEN isfinite(Latitude) AND isfinite(Longitude)
                     AND (Latitude != 0 OR Longitude != 0)
                THEN [Latitude, Longitude] END AS point
    FROM property_records
),
ties AS (
    SELECT record_id AS a, unnest([
        if(key IS NULL, record_id, min(record_id) OVER (PARTITION BY key)),
        if(address IS NULL, record_id, min(record_id) OVER (PARTITION BY address)),
        if(point IS NULL, record_id, min(record_id) OVER (PARTITION BY point))
    ]) AS b FROM traits
),
links AS MATERIALIZED (SELECT a, b FROM ties UNION SELECT b, a FROM ties),
-- Every record that no lower one is tied to spreads its id to all higher records that it reaches.
reach AS (
    SELECT a AS origin, a AS record_id FROM ties GROUP BY a HAVING min(b) = a
    UNION
    SELECT origin, b FROM reach JOIN links ON a = record_id WHERE b > origin
)
SELECT record_id, min(origin) AS home_id, count(*) OVER (PARTITION BY min(origin)) AS home_records
FROM reach GROUP BY record_id
