WITH ${records},
counted AS (
    SELECT ListingKey, modified_at, MlsStatus, ListPrice FROM updates WHERE ListingKey != ''
    QUALIFY update_id = max(update_id) OVER (PARTITION BY ListingKey, modified_at)
),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY ListingKey ORDER BY modified_at)
            - row_number() OVER (PARTITION BY ListingKey, MlsStatus, ListPrice ORDER BY modified_at)
              AS island
    FROM counted
)
SELECT ListingKey, (row_number() OVER in_time)::int AS period_no, MlsStatus, ListPrice,
       min(modified_at) AS valid_from, lead(min(modified_at)) OVER in_time AS valid_to,
       count(*) AS update_count
FROM islands GROUP BY ListingKey, MlsStatus, ListPrice, island
WINDOW in_time AS (PARTITION BY ListingKey ORDER BY min(modified_at))
