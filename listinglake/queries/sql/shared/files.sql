-- The export folder's files with their split headers, the input files, and each header position.
files AS (
    SELECT file_id, file_name, modified_at,
           CASE WHEN file_name GLOB 'Sold*.csv' THEN 'sold'
                WHEN file_name GLOB 'Listing*.csv' THEN 'listings' END AS dataset,
           nullif(regexp_extract(
               file_name, '^(?:Sold|Listing)(\d{4}(?:0[1-9]|1[0-2]))\.csv$', 1), '') AS file_month,
           if(line != '', ${split_line}, []) AS header
    FROM (SELECT *, regexp_replace(header_line, '^\x{FEFF}', '') AS line FROM snapshot_files)
    WHERE folder = 'raw'
),
inputs AS (SELECT * FROM files WHERE dataset IS NOT NULL AND NOT contains(file_name, '_filled')),
positions AS (
    SELECT file_id, place, name, list_position(header, name) AS first_place,
           if(copy = 0, name, list_filter(
               list_transform(range(1, len(header) + 1), lambda n: name || '.' || n),
               lambda other: NOT list_contains(header, other))[copy]) AS column_name
    FROM (
        SELECT *, row_number() OVER (PARTITION BY file_id, name ORDER BY place) - 1 AS copy
        FROM (SELECT file_id, header, unnest(header) AS name,
                     generate_subscripts(header, 1) AS place FROM files)
    )
)
