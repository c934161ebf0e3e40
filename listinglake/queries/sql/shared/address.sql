CASE WHEN trim(UnparsedAddress, ' ') != '' AND PostalCode != ''
          AND NOT starts_with(trim(UnparsedAddress, ' '), '0 ')
     THEN [regexp_replace(translate(trim(UnparsedAddress, ' '),
               'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ' +', ' ', 'g'),
           PostalCode[:5]] END
