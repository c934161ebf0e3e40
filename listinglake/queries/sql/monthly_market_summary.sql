WITH ${rows}
SELECT CountyOrParish, strftime(row_date, '%Y%m') AS month_label,
       count(*) FILTER (dataset = 'listings') AS new_listings,
       count(*) FILTER (dataset = 'sold') AS closed_sales,
       median(ListPrice::double) FILTER (dataset = 'listings' AND ListPrice > 0)
           AS median_list_price,
       median(ClosePrice::double) FILTER (dataset = 'sold' AND ClosePrice > 0)
           AS median_close_price,
       median(DaysOnMarket::double) FILTER (dataset = 'sold' AND DaysOnMarket >= 0)
           AS median_days_on_market
FROM history WHERE row_date IS NOT NULL GROUP BY ALL
