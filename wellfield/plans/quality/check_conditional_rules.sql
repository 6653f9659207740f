SELECT 'protection_zone' AS table_name, t_id, 'kantonaletypbezeichnung' AS column_name,
       kantonaletypbezeichnung AS bad_value, 'hard' AS severity
FROM protection_zone
WHERE if(typ LIKE '%kantonal%',
         bad_value IS NULL OR NOT contains(bad_value, 'S3P'),
         NOT contains(bad_value, '_NULL_'))
UNION ALL
SELECT 'legal_status', t_id, 'rechtskraftdatum', NULL, 'hard'
FROM legal_status
WHERE rechtsstatus = 'inKraft' AND rechtskraftdatum IS NULL
