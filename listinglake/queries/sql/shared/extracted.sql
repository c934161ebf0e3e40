${chains},
${page_records},
-- What the latest pulls of February 2026 export.
extracted AS (
    SELECT dataset, page_records.*
    FROM (
        SELECT * FROM feed_pulls WHERE month_label = '202602'
        QUALIFY row_number() OVER (
            PARTITION BY dataset, slice_id ORDER BY started_at DESC, pull_id DESC) = 1
    ) JOIN chain USING (pull_id) JOIN page_records USING (page_id)
    WHERE ${belongs_to_pull}
)
