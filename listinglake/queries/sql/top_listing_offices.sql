WITH ${records},
offices AS (
    SELECT CountyOrParish, close_year, ListOfficeName, count(*) AS sale_count,
           sum(ClosePrice)::decimal(24,2) AS sold_volume,
           sum(sum(ClosePrice)) OVER (PARTITION BY CountyOrParish, close_year) AS market_volume
    FROM sales GROUP BY CountyOrParish, close_year, ListOfficeName
)
SELECT CountyOrParish, close_year,
       row_number() OVER (PARTITION BY CountyOrParish, close_year
                          ORDER BY sold_volume DESC, ListOfficeName)::int AS office_rank,
       ListOfficeName, sale_count, sold_volume,
       sold_volume::double / market_volume::double AS market_share
FROM offices WHERE ListOfficeName != '' QUALIFY office_rank <= 10
