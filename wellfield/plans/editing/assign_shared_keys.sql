WITH keys (place, table_name, t_id) AS (
    SELECT 1, 'legal_status', t_id FROM legal_status
    UNION ALL SELECT 2, 'protection_site', t_id FROM protection_site
    UNION ALL SELECT 3, 'protection_zone', t_id FROM protection_zone
    UNION ALL SELECT 4, 'legal_document', t_id FROM legal_document
    UNION ALL SELECT 5, 'protection_sector', t_id FROM protection_sector
    UNION ALL SELECT 6, 'site_document', t_id FROM site_document
    UNION ALL SELECT 7, 'zone_document', t_id FROM zone_document
)
SELECT DISTINCT table_name, t_id AS old_id, dense_rank() OVER (ORDER BY place, t_id) AS new_id
FROM keys
