WITH RECURSIVE ${chains},
${page_records}
SELECT pull_id, ListingKey, count(*) AS deliveries, min(page_no) AS first_page_no,
       max(page_no) AS last_page_no,
       count(DISTINCT [MlsStatus, ListPrice::text, ClosePrice::text]) AS versions
FROM chain JOIN page_records USING (page_id) WHERE ListingKey IS NOT NULL
GROUP BY pull_id, ListingKey HAVING count(*) > 1
