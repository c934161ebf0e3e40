WITH RECURSIVE ${chains}
SELECT page_id, replies.pull_id,
       CASE WHEN page_id NOT IN (SELECT page_id FROM last_tries) THEN 'superseded'
            WHEN NOT good THEN 'bad'
            WHEN page_no IS NOT NULL THEN 'chain' ELSE 'unreached' END AS page_role,
       page_no
FROM replies LEFT JOIN chain USING (page_id)
