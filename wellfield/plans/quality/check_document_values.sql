WITH broken (t_id, column_name, bad_value, severity) AS (
    SELECT t_id, 'textimweb', textimweb, 'soft' FROM legal_document
        WHERE textimweb NOT LIKE 'http%'
    UNION ALL SELECT t_id, 'titel', titel, 'hard' FROM legal_document
        WHERE titel NOT IN
            ('Regierungsratsbeschluss', 'Schutzzonenreglement', 'Schutzzonenplan', '_ANDERE')
    UNION ALL SELECT t_id, 'gemeinde', gemeinde::VARCHAR, 'hard' FROM legal_document
        WHERE gemeinde < 1 OR gemeinde > 9999
)
SELECT t_id, column_name, 'legal_document' AS table_name, bad_value, severity FROM broken
