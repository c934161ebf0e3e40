WITH RECURSIVE ${chains},
${page_records},
complete AS (
    SELECT slice_id, pull_id,
           row_number() OVER (PARTITION BY slice_id ORDER BY started_at DESC, pull_id DESC) AS age
    FROM pull_ends WHERE stop_url IS NULL QUALIFY count(*) OVER (PARTITION BY slice_id) > 1
),
states AS (
    SELECT slice_id, age, ListingKey, MlsStatus, CloseDate, ClosePrice
    FROM complete JOIN chain USING (pull_id) JOIN page_records USING (page_id)
    WHERE ListingKey IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY pull_id, ListingKey ORDER BY page_no DESC, record_no DESC) = 1
)
SELECT slice_id, ListingKey,
       CASE WHEN o.age IS NULL THEN 'added' WHEN n.age IS NULL THEN 'removed' ELSE 'changed' END
           AS difference,
       o.MlsStatus AS old_status, n.MlsStatus AS new_status,
       o.CloseDate AS old_close_date, n.CloseDate AS new_close_date,
       o.ClosePrice AS old_close_price, n.ClosePrice AS new_close_price
FROM (FROM states WHERE age = 2) o FULL JOIN (FROM states WHERE age = 1) n
     USING (slice_id, ListingKey)
WHERE o.age IS NULL OR n.age IS NULL OR o.MlsStatus IS DISTINCT FROM n.MlsStatus
   OR o.CloseDate IS DISTINCT FROM n.CloseDate OR o.ClosePrice IS DISTINCT FROM n.ClosePrice
