WITH ${lines},
pairs AS (
    SELECT file_name, place, column_name, first_place, line_id,
           if(cells[first_place] IN ${markers}, NULL, cells[first_place]) AS original,
           if(cells[place] IN ${markers}, NULL, cells[place]) AS later
    FROM inputs JOIN positions USING (file_id)
    LEFT JOIN (FROM file_lines WHERE line_kind = 'row') USING (file_id)
    WHERE place > first_place
)
SELECT file_name, place::int AS column_position, column_name AS resolved_name,
       first_place::int AS first_position, count(line_id) AS row_count,
       count(*) FILTER (original IS DISTINCT FROM later) AS rows_differing,
       count(later) FILTER (original IS NULL) AS only_in_copy
FROM pairs GROUP BY ALL
