WITH keys (place, table_name, t_id) AS (
    SELECT 1, 'legal_status', t_id FROM legal_status
    UNION ALL SELECT 2, 'protection_site', t_id FROM protection_site
    UNION ALL SELECT 3, 'protection_zone', t_id FROM protection_zone
    UNION ALL SELECT 4, 'legal_document', t_id FROM legal_document
    UNION ALL SELECT 5, 'protection_sector', t_id FROM protection_sector
    UNION ALL SELECT 6, 'site_document', t_id FROM site_document
    UNION ALL SELECT 7, 'zone_document', t_id FROM zone_document
)
SELECT table_name, t_id, 't_id' AS column_name, 'hard' AS severity, count(*) AS occurrences
FROM keys GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'legal_document', t_id, 'textimweb', 'hard',
       count(textimweb) OVER (PARTITION BY textimweb) AS holders
FROM legal_document QUALIFY holders > 1
UNION ALL
SELECT 'legal_document', t_id, 'offiziellertitel', 'soft',
       count(offiziellertitel) OVER (PARTITION BY offiziellertitel) AS holders
FROM legal_document QUALIFY holders > 1
