SELECT * FROM (SELECT ${read_back_fields} FROM property_records)
WHERE MlsStatus = 'Closed' AND strftime(CloseDate, '%Y%m') = '202602'
