WITH unlisted (table_name, t_id, column_name, bad_value) AS (
    SELECT 'protection_zone', t_id, 'typ', typ FROM protection_zone
        WHERE typ NOT IN ('S1', 'S2', 'S3', 'S3_kantonal')
    UNION ALL SELECT 'protection_site', t_id, 'typ', typ FROM protection_site
        WHERE typ != 'Areal'
    UNION ALL SELECT 'protection_sector', t_id, 'typ', typ FROM protection_sector
        WHERE typ NOT IN ('Ao', 'Au', 'Zo', 'Zu', 'UB')
    UNION ALL SELECT 'legal_document', t_id, 'art', art FROM legal_document
        WHERE art NOT IN ('Rechtsvorschrift', 'GesetzlicheGrundlage', 'Hinweis')
    UNION ALL SELECT 'legal_document', t_id, 'rechtsstatus', rechtsstatus FROM legal_document
        WHERE rechtsstatus NOT IN ('inKraft', 'provisorisch', 'aufgehoben')
    UNION ALL SELECT 'legal_status', t_id, 'rechtsstatus', rechtsstatus FROM legal_status
        WHERE rechtsstatus NOT IN ('inKraft', 'provisorisch', 'aufgehoben')
)
SELECT *, bad_value LIKE 'Umbauproblem%' AS mapping_failure, 'hard' AS severity FROM unlisted
