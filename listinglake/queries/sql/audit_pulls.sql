WITH RECURSIVE ${chains}
SELECT e.pull_id,
       CASE WHEN stop_url IS NULL THEN 'complete'
            WHEN t.page_id IN (SELECT page_id FROM chain) THEN 'loop'
            WHEN t.page_id IS NULL THEN 'no_reply'
            WHEN http_status IS NULL THEN 'timeout'
            WHEN http_status != 200 THEN 'http_error' ELSE 'bad_body' END AS outcome,
       stop_url, pages_read::bigint AS pages_read,
       (SELECT coalesce(sum(record_count), 0)::bigint FROM chain c WHERE c.pull_id = e.pull_id)
           AS records_read,
       (SELECT count(*) FROM replies r WHERE r.pull_id = e.pull_id AND NOT r.good) AS bad_replies
FROM pull_ends e LEFT JOIN last_tries t ON t.pull_id = e.pull_id AND request_url = stop_url
