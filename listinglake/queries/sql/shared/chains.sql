${replies},
-- The pages on each pull's chain, and where each chain ends.
last_tries AS MATERIALIZED (
    SELECT * EXCLUDE (records), len(records) AS record_count FROM replies
    QUALIFY page_id = max(page_id) OVER (PARTITION BY pull_id, request_url)
),
chain AS (
    SELECT t.pull_id, page_id, request_url, next_url, record_count, 1 AS page_no, [page_id] AS seen
    FROM feed_pulls p JOIN last_tries t ON t.pull_id = p.pull_id AND request_url = first_url
    WHERE good
    UNION ALL
    SELECT t.pull_id, t.page_id, t.request_url, t.next_url, t.record_count, page_no + 1,
           list_append(seen, t.page_id)
    FROM chain c JOIN last_tries t ON t.pull_id = c.pull_id AND t.request_url = c.next_url
    WHERE good AND NOT list_contains(seen, t.page_id)
),
pull_ends AS (
    SELECT p.*, coalesce(page_no, 0) AS pages_read,
           if(page_no IS NULL, first_url, next_url) AS stop_url
    FROM feed_pulls p LEFT JOIN chain USING (pull_id)
    QUALIFY row_number() OVER (PARTITION BY pull_id ORDER BY page_no DESC) = 1
)
