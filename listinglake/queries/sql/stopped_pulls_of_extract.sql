WITH RECURSIVE ${chains},
taken AS (
    SELECT * FROM pull_ends
    QUALIFY row_number() OVER (
        PARTITION BY dataset, month_label, slice_id ORDER BY started_at DESC, pull_id DESC) = 1
)
SELECT dataset, month_label, slice_id, e.pull_id, pages_read::bigint AS pages_read, stop_url,
       CASE WHEN t.page_id IN (SELECT page_id FROM chain) THEN 'loop'
            WHEN t.page_id IS NULL THEN 'no_reply'
            WHEN t.http_status IS NULL THEN 'timeout'
            WHEN t.http_status != 200 THEN 'http_error' ELSE 'bad_body' END AS outcome,
       if(good, NULL, t.http_status) AS http_status,
       if(t.http_status != 200, response_body, NULL) AS error_message
FROM taken e
LEFT JOIN last_tries t ON t.pull_id = e.pull_id AND t.request_url = stop_url
LEFT JOIN feed_pages b ON b.page_id = t.page_id
WHERE stop_url IS NOT NULL
