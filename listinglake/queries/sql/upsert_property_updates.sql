WITH ${records}
SELECT ListingKey, ListingContractDate, MlsStatus, PropertyType, ListPrice, CloseDate, ClosePrice,
       LivingArea, update_id,
       CASE WHEN update_id IS NULL THEN 'kept'
            WHEN ListingKey IN (SELECT ListingKey FROM current_records) THEN 'updated'
            ELSE 'inserted' END AS origin,
       list_count([${sold_texts}])::int AS non_null_fields
FROM new_states
