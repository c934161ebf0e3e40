-- Every reply with its link and records, if it is good.
replies AS (
    SELECT page_id, pull_id, request_url, http_status, body IS NOT NULL AS good,
           body ->> '$."@odata.nextLink"' AS next_url,
           coalesce(list_filter(
               json_extract(body, '$.value[*]'), lambda item: json_type(item) = 'OBJECT'
           ), []) AS records
    FROM (
        SELECT *, CASE WHEN http_status = 200 AND json_valid(response_body)
                            AND regexp_matches(response_body, '^\s*\{')
                       THEN response_body END AS body
        FROM feed_pages
    )
)
