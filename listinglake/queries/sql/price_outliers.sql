WITH ${records},
priced AS (
    SELECT record_id, CountyOrParish, ClosePrice::double / LivingArea AS price_per_sqft
    FROM sales WHERE LivingArea > 0 AND isfinite(LivingArea)
),
fenced AS (
    SELECT *, quantile_cont(price_per_sqft, 0.25) OVER county AS lower_quartile,
              quantile_cont(price_per_sqft, 0.75) OVER county AS upper_quartile
    FROM priced WINDOW county AS (PARTITION BY CountyOrParish)
)
SELECT *, CASE
    WHEN price_per_sqft < lower_quartile - 1.5 * (upper_quartile - lower_quartile) THEN 'low'
    WHEN price_per_sqft > upper_quartile + 1.5 * (upper_quartile - lower_quartile) THEN 'high'
    END AS direction
FROM fenced WHERE direction IS NOT NULL
