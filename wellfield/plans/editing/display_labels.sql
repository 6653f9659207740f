SELECT 'legal_document' AS table_name, t_id,
       format('{} {}', ifnull(abkuerzung, titel), ifnull(offiziellenr, t_id::VARCHAR)) AS label
FROM legal_document
UNION ALL SELECT 'protection_zone', t_id, format('{} (ID: {})', typ, t_id) FROM protection_zone
UNION ALL SELECT 'protection_sector', t_id, format('{} (id: {})', typ, t_id) FROM protection_sector
UNION ALL SELECT 'protection_site', t_id, t_id::VARCHAR FROM protection_site
UNION ALL
SELECT 'legal_status', t_id, format('{} - {}', strftime(rechtskraftdatum, '%d.%m.%Y'), rechtsstatus)
FROM legal_status
