${fields},
-- The records of all good replies with all fields typed.
raw_records AS (
    SELECT page_id, unnest(records) AS record, generate_subscripts(records, 1)::int AS record_no
    FROM replies
),
record_entries AS (
    SELECT page_id, record_no, unnest(json_keys(record)) AS field,
           unnest(json_extract_string(record, '$.*')) AS text
    FROM raw_records
),
page_records AS (
    SELECT page_id, record_no, ${typed_fields}
    FROM raw_records LEFT JOIN (
        SELECT page_id, record_no, map_from_entries(list((field, ${fitted}))) AS texts
        FROM record_entries JOIN fields USING (field) WHERE text != '' GROUP BY ALL
    ) USING (page_id, record_no)
)
