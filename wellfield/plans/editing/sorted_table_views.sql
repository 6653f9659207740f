WITH listed (table_name, t_id, sort_date) AS (
    SELECT 'legal_document', t_id, publiziertab FROM legal_document
    UNION ALL SELECT 'legal_status', t_id, rechtskraftdatum FROM legal_status
    UNION ALL SELECT 'protection_zone', t_id, NULL FROM protection_zone
)
SELECT table_name, t_id,
       row_number() OVER (PARTITION BY table_name ORDER BY sort_date NULLS FIRST, t_id)
           AS view_position,
       sort_date
FROM listed
