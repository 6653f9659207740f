WITH texts (table_name, t_id, column_name, alanguage, atext) AS (
    SELECT 'protection_zone', t_id, 'bemerkungen',
        bemerkungen_lang, bemerkungen FROM protection_zone
    UNION ALL SELECT 'protection_site', t_id, 'bemerkungen',
        bemerkungen_lang, bemerkungen FROM protection_site
    UNION ALL SELECT 'protection_sector', t_id, 'bemerkungen',
        bemerkungen_lang, bemerkungen FROM protection_sector
    UNION ALL SELECT 'legal_status', t_id, 'bemerkungen',
        bemerkungen_lang, bemerkungen FROM legal_status
    UNION ALL SELECT 'protection_zone', t_id, 'kantonaletypbezeichnung',
        kantonaletypbezeichnung_lang, kantonaletypbezeichnung FROM protection_zone
    UNION ALL SELECT 'protection_sector', t_id, 'kantonaletypbezeichnung',
        kantonaletypbezeichnung_lang, kantonaletypbezeichnung FROM protection_sector
    UNION ALL SELECT 'legal_status', t_id, 'kantonalerstatus',
        kantonalerstatus_lang, kantonalerstatus FROM legal_status
)
SELECT * FROM texts WHERE atext IS NOT NULL
