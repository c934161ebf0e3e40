WITH ${replies},
${page_records},
counted AS (SELECT pull_id, min(page_id) AS page_id FROM replies WHERE good
            GROUP BY pull_id, request_url)
SELECT pull_id, dataset, month_label, count(DISTINCT page_id) AS pages_read,
       count(record_no) AS records_read, count(*) FILTER (${belongs_to_pull}) AS records_exported,
       (sum(ListPrice) FILTER (${belongs_to_pull}))::decimal(24,2) AS list_price_sum
FROM counted JOIN feed_pulls USING (pull_id) LEFT JOIN page_records USING (page_id)
GROUP BY pull_id, dataset, month_label
