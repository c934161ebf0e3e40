WITH RECURSIVE ${chains},
${page_records},
slices AS (
    SELECT slice_id, last(pull_id ORDER BY started_at, pull_id) AS latest_pull_id,
           last(pull_id ORDER BY started_at, pull_id) FILTER (stop_url IS NULL) AS published_pull_id
    FROM pull_ends GROUP BY slice_id
),
exported AS (
    SELECT pull_id, count(*) AS total
    FROM feed_pulls JOIN chain USING (pull_id) JOIN page_records USING (page_id)
    WHERE ${belongs_to_pull} GROUP BY pull_id
)
SELECT slices.*,
       CASE WHEN published_pull_id IS NULL THEN 'unpublished'
            WHEN published_pull_id = latest_pull_id THEN 'current' ELSE 'kept_older' END AS outcome,
       coalesce(total, 0) AS records_published
FROM slices LEFT JOIN exported ON pull_id = published_pull_id
