WITH ${replies},
${page_records},
sources AS (
    SELECT page_id, dataset, (sum(len(records)) OVER (PARTITION BY dataset))::bigint AS total
    FROM replies JOIN feed_pulls USING (pull_id)
)
SELECT dataset, field AS field_name, total - count(*) AS absent_count,
       count(*) FILTER (text IS NULL) AS null_count, count(*) FILTER (text = '') AS empty_count,
       count(*) FILTER (text != '') AS filled_count,
       in_listings IS NOT NULL AND (dataset = 'sold' OR in_listings) AS exported
FROM record_entries JOIN sources USING (page_id) LEFT JOIN fields USING (field)
GROUP BY dataset, field, total, in_listings
