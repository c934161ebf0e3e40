SELECT ${filled_fields} FROM property_records
