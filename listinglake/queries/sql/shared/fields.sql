-- The 79 exported fields in layout order.
fields(field_place, field, kind, in_listings) AS (VALUES ${field_rows})
