WITH ${fields},
${files},
compared AS (
    SELECT file_name, dataset, header,
           list_filter(header, lambda name, place: list_position(header, name) = place) AS names,
           (SELECT list(field ORDER BY field_place) FROM fields
            WHERE dataset = 'sold' OR in_listings) AS layout
    FROM inputs
)
SELECT file_name, dataset,
       coalesce(array_to_string([n FOR n IN layout IF n NOT IN names], '|'), '') AS missing_columns,
       coalesce(array_to_string([n FOR n IN names IF n NOT IN layout], '|'), '') AS extra_columns,
       [n FOR n IN names IF n IN layout] != [n FOR n IN layout IF n IN names] AS reordered,
       (len(header) - len(names))::int AS repeated_positions
FROM compared
