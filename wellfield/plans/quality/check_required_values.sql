WITH nulls (table_name, t_id, column_name) AS (
    SELECT 'legal_document', t_id, 'art'
        FROM legal_document WHERE art IS NULL
    UNION ALL SELECT 'legal_document', t_id, 'titel'
        FROM legal_document WHERE titel IS NULL
    UNION ALL SELECT 'legal_document', t_id, 'publiziertab'
        FROM legal_document WHERE publiziertab IS NULL
    UNION ALL SELECT 'legal_document', t_id, 'rechtsstatus'
        FROM legal_document WHERE rechtsstatus IS NULL
    UNION ALL SELECT 'legal_document', t_id, 'textimweb'
        FROM legal_document WHERE textimweb IS NULL
    UNION ALL SELECT 'legal_document', t_id, 'offiziellertitel'
        FROM legal_document WHERE offiziellertitel IS NULL
    UNION ALL SELECT 'protection_sector', t_id, 'typ'
        FROM protection_sector WHERE typ IS NULL
    UNION ALL SELECT 'protection_sector', t_id, 'bemerkungen_lang'
        FROM protection_sector WHERE bemerkungen_lang IS NULL
    UNION ALL SELECT 'protection_site', t_id, 'typ'
        FROM protection_site WHERE typ IS NULL
    UNION ALL SELECT 'protection_site', t_id, 'istaltrechtlich'
        FROM protection_site WHERE istaltrechtlich IS NULL
    UNION ALL SELECT 'protection_site', t_id, 'astatus'
        FROM protection_site WHERE astatus IS NULL
    UNION ALL SELECT 'protection_zone', t_id, 'typ'
        FROM protection_zone WHERE typ IS NULL
    UNION ALL SELECT 'protection_zone', t_id, 'istaltrechtlich'
        FROM protection_zone WHERE istaltrechtlich IS NULL
    UNION ALL SELECT 'protection_zone', t_id, 'astatus'
        FROM protection_zone WHERE astatus IS NULL
    UNION ALL SELECT 'protection_zone', t_id, 'bemerkungen_lang'
        FROM protection_zone WHERE bemerkungen_lang IS NULL
    UNION ALL SELECT 'legal_status', t_id, 'rechtsstatus'
        FROM legal_status WHERE rechtsstatus IS NULL
    UNION ALL SELECT 'legal_status', t_id, 'rechtskraftdatum'
        FROM legal_status WHERE rechtskraftdatum IS NULL
    UNION ALL SELECT 'zone_document', t_id, 'rechtsvorschrift'
        FROM zone_document WHERE rechtsvorschrift IS NULL
    UNION ALL SELECT 'zone_document', t_id, 'zone_id'
        FROM zone_document WHERE zone_id IS NULL
    UNION ALL SELECT 'site_document', t_id, 'rechtsvorschrift'
        FROM site_document WHERE rechtsvorschrift IS NULL
    UNION ALL SELECT 'site_document', t_id, 'site_id'
        FROM site_document WHERE site_id IS NULL
)
SELECT DISTINCT *, if(column_name = 'offiziellertitel', 'soft', 'hard') AS severity FROM nulls
