WITH ${records}
SELECT modified_at::date AS change_day, MlsStatus, count(*) AS update_count,
       count(*) FILTER (received_at > modified_at + INTERVAL 24 HOUR) AS late_count,
       floor(max(epoch_us(received_at) - epoch_us(modified_at)) / 1e6)::bigint AS max_delay_seconds
FROM updates WHERE PropertyType = 'Residential' GROUP BY ALL
