${files},
-- Every line with its cells and kind, and every cell of every row.
file_lines AS (
    SELECT *, CASE
        WHEN regexp_full_match(line, '[ \t]*') THEN 'blank'
        WHEN NOT regexp_full_match(line || ',', '(("([^"]|"")*"|[^",][^,]*|),)*') THEN 'broken'
        WHEN len(cells) > width THEN 'broken'
        ELSE 'row' END AS line_kind
    FROM (
        SELECT file_id, line_id, line, len(header) AS width, ${split_line} AS cells
        FROM (SELECT file_id, line_id, line_text AS line FROM snapshot_lines)
        JOIN files USING (file_id)
        WHERE len(header) > 0
    )
),
input_rows AS (
    SELECT dataset, file_id, file_name, file_month, modified_at, line_id
    FROM file_lines JOIN inputs USING (file_id) WHERE line_kind = 'row'
),
row_cells AS (
    SELECT file_id, line_id, column_name, cell, if(cell IN ${markers}, NULL, cell) AS text
    FROM (SELECT file_id, line_id, unnest(cells) AS cell, generate_subscripts(cells, 1) AS place
          FROM file_lines WHERE line_kind = 'row')
    JOIN positions USING (file_id, place)
)
