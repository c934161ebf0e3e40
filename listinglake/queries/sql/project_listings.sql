SELECT ${listing_fields} FROM (SELECT ${filled_fields} FROM property_records)
