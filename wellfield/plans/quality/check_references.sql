WITH dangling (table_name, t_id, column_name, missing_id) AS (
    SELECT 'protection_site', t_id, 'astatus', astatus
        FROM protection_site WHERE astatus NOT IN (SELECT t_id FROM legal_status)
    UNION ALL SELECT 'protection_zone', t_id, 'astatus', astatus
        FROM protection_zone WHERE astatus NOT IN (SELECT t_id FROM legal_status)
    UNION ALL SELECT 'site_document', t_id, 'rechtsvorschrift', rechtsvorschrift
        FROM site_document WHERE rechtsvorschrift NOT IN (SELECT t_id FROM legal_document)
    UNION ALL SELECT 'site_document', t_id, 'site_id', site_id
        FROM site_document WHERE site_id NOT IN (SELECT t_id FROM protection_site)
    UNION ALL SELECT 'zone_document', t_id, 'rechtsvorschrift', rechtsvorschrift
        FROM zone_document WHERE rechtsvorschrift NOT IN (SELECT t_id FROM legal_document)
    UNION ALL SELECT 'zone_document', t_id, 'zone_id', zone_id
        FROM zone_document WHERE zone_id NOT IN (SELECT t_id FROM protection_zone)
)
SELECT DISTINCT *, 'hard' AS severity FROM dangling WHERE missing_id IS NOT NULL
