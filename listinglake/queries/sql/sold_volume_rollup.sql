WITH ${records}
SELECT close_year,
       CASE grouping(StateOrProvince, CountyOrParish, City)
           WHEN 0 THEN 'city' WHEN 1 THEN 'county' WHEN 3 THEN 'state' ELSE 'all' END AS area_level,
       StateOrProvince, CountyOrParish, City, count(*) AS sale_count,
       sum(ClosePrice)::decimal(24,2) AS sold_volume, median(ClosePrice::double) AS median_price,
       count(DISTINCT nullif(ListOfficeName, '')) AS office_count
FROM sales GROUP BY close_year, ROLLUP (StateOrProvince, CountyOrParish, City)
