WITH ${rows},
${reported_months},
calendar AS (SELECT unnest(['sold', 'listings']) AS dataset, month_label FROM months)
SELECT c.dataset, month_label,
       EXISTS (FROM inputs i WHERE i.dataset = c.dataset AND i.file_month = month_label)
           AS has_month_file,
       count(line_id) AS row_count, count(DISTINCT ListingKey) AS listing_count,
       count(DISTINCT file_id) AS source_files
FROM calendar c
LEFT JOIN history h ON h.dataset = c.dataset AND strftime(row_date, '%Y%m') = month_label
GROUP BY c.dataset, month_label
