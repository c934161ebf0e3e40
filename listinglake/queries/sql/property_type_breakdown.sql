WITH ${rows}
SELECT dataset, PropertyType, count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY dataset) AS row_share,
       CASE WHEN PropertyType = 'Residential' THEN 'kept'
            WHEN translate(trim(PropertyType, ' '), 'RESIDNTAL', 'residntal') = 'residential'
                THEN 'near_miss'
            ELSE 'dropped' END AS verdict
FROM typed_rows GROUP BY dataset, PropertyType
