WITH ${records},
city_sales AS (
    SELECT City, date_trunc('month', CloseDate) AS month, ClosePrice::double AS price
    FROM sales WHERE City != ''
),
monthly AS (
    SELECT City, month, count(*) AS sale_count, median(price) AS median_price
    FROM city_sales GROUP BY ALL
)
SELECT m.City, strftime(m.month, '%Y%m') AS month_label, m.sale_count, m.median_price,
       (SELECT median(price) FROM city_sales s
        WHERE s.City = m.City AND s.month BETWEEN m.month - INTERVAL 2 MONTH AND m.month)
           AS median_3_months,
       m.median_price / p.median_price AS month_change,
       m.median_price / y.median_price AS year_change
FROM monthly m
LEFT JOIN monthly p ON p.City = m.City AND p.month = m.month - INTERVAL 1 MONTH
LEFT JOIN monthly y ON y.City = m.City AND y.month = m.month - INTERVAL 1 YEAR
