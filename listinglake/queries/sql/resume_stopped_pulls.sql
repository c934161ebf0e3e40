WITH RECURSIVE ${chains},
${page_records},
halts AS (
    SELECT pull_id, min(page_no) AS halted_at
    FROM chain JOIN replies USING (pull_id, request_url) WHERE NOT good GROUP BY pull_id
)
SELECT pull_id, page_no, record_no, ListingKey, if(page_no >= halted_at, 2, 1) AS run_no
FROM chain JOIN page_records USING (page_id) LEFT JOIN halts USING (pull_id)
