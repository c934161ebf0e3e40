WITH ${records},
states AS (
    SELECT 'old' AS age, ListingKey, ListingContractDate, MlsStatus, CloseDate FROM current_records
    UNION ALL
    SELECT 'new', ListingKey, ListingContractDate, MlsStatus, CloseDate FROM new_states
),
members AS (
    SELECT dataset, strftime(day, '%Y%m') AS month_label, ListingKey,
           bool_or(age = 'old') AS was_in, bool_or(age = 'new') AS is_in
    FROM (
        SELECT 'listings' AS dataset, ListingContractDate AS day, * FROM states
        UNION ALL
        SELECT 'sold', CloseDate, * FROM states WHERE MlsStatus = 'Closed'
    ) WHERE day IS NOT NULL GROUP BY ALL
)
SELECT dataset, month_label,
       count(*) FILTER (was_in) AS rows_before, count(*) FILTER (is_in) AS rows_after,
       count(*) FILTER (NOT was_in) AS rows_entered, count(*) FILTER (NOT is_in) AS rows_left
FROM members LEFT JOIN newest_updates USING (ListingKey)
GROUP BY dataset, month_label HAVING count(update_id) > 0
