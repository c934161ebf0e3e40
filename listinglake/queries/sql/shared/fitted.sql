-- The canonical spelling of `text` as a value of type `kind`, or null if it does not fit.
CASE
    WHEN kind = 'string' THEN text
    WHEN kind = 'boolean' THEN if(lower(text) IN ('true', 'false'), lower(text), NULL)
    WHEN kind = 'date' THEN CASE
        WHEN starts_with(text, '0000') THEN NULL
        WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d') THEN try_cast(text AS date)::text
        WHEN regexp_full_match(
            text, '\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d:\d\d)'
        ) THEN (
            try_cast(text[:16] || ':00' AS timestamp) - to_minutes(if(ends_with(text, 'Z'), 0,
                try_cast(text[-6:-4] AS int) * 60 + try_cast(text[-6] || text[-2:] AS int)))
        )::date::text END
    WHEN NOT ${is_number} THEN NULL
    WHEN NOT isfinite(try_cast(text AS double)) THEN NULL
    WHEN kind = 'double' THEN (try_cast(text AS double) + 0)::text
    WHEN kind = 'decimal(14,2)' THEN try_cast(text AS decimal(14,2))::text
    WHEN try_cast(text AS double) % 1 != 0 THEN NULL
    WHEN kind = 'int' THEN try_cast(try_cast(text AS decimal(38,6)) AS int)::text
    WHEN kind = 'bigint' THEN try_cast(try_cast(text AS decimal(38,6)) AS bigint)::text
END
