WITH filled (table_name, t_id, column_name, new_value) AS (
    SELECT 'legal_document', t_id, 'kanton', 'SO'
        FROM legal_document WHERE kanton IS NULL
    UNION ALL SELECT 'legal_document', t_id, 'rechtsstatus', 'inKraft'
        FROM legal_document WHERE rechtsstatus IS NULL
    UNION ALL SELECT 'legal_status', t_id, 'rechtsstatus', 'inKraft'
        FROM legal_status WHERE rechtsstatus IS NULL
    UNION ALL SELECT 'protection_zone', t_id, 'bemerkungen_lang', 'de'
        FROM protection_zone WHERE bemerkungen_lang IS NULL
    UNION ALL SELECT 'protection_site', t_id, 'bemerkungen_lang', 'de'
        FROM protection_site WHERE bemerkungen_lang IS NULL
    UNION ALL SELECT 'protection_sector', t_id, 'bemerkungen_lang', 'de'
        FROM protection_sector WHERE bemerkungen_lang IS NULL
    UNION ALL SELECT 'protection_zone', t_id, 'kantonaletypbezeichnung_lang', 'de'
        FROM protection_zone WHERE kantonaletypbezeichnung_lang IS NULL
)
SELECT * FROM filled
