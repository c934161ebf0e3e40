WITH ${lines}
SELECT file_name, dataset, len(header)::int AS header_cells, count(line_id) AS line_count,
       count(*) FILTER (line_kind = 'blank') AS blank_lines,
       count(*) FILTER (line_kind = 'broken') AS broken_lines,
       count(*) FILTER (line_kind = 'row') AS row_count,
       count(*) FILTER (line_kind = 'row' AND len(cells) < width) AS short_rows,
       count(*) FILTER (line_kind = 'row' AND contains(line, chr(10))) AS multiline_rows,
       count(*) FILTER (line_kind = 'row' AND cells = header) AS header_rows,
       count(*) FILTER (line_kind = 'row') - count(DISTINCT line) FILTER (line_kind = 'row')
           AS repeated_rows
FROM inputs LEFT JOIN file_lines USING (file_id) GROUP BY ALL
