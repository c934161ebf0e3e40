WITH ${records}
SELECT strftime(CloseDate, '%Y%m') AS month_label, count(*) AS sale_count,
       sum(ClosePrice)::decimal(24,2) AS sold_volume
FROM new_states
WHERE MlsStatus = 'Closed' AND PropertyType = 'Residential' AND CloseDate IS NOT NULL
GROUP BY ALL
