WITH ${rows}
SELECT ${listing_fields} FROM typed_rows WHERE dataset = 'listings'
UNION ALL BY NAME
SELECT ${sold_fields} FROM typed_rows WHERE false
