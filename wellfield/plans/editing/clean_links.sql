WITH pairs (table_name, t_id, document, other, other_exists) AS (
    SELECT 'zone_document', *, zone_id IN (SELECT t_id FROM protection_zone) FROM zone_document
    UNION ALL
    SELECT 'site_document', *, site_id IN (SELECT t_id FROM protection_site) FROM site_document
    UNION ALL
    SELECT 'document_hint', *, hinweis IN (SELECT t_id FROM legal_document) FROM document_hint
)
SELECT DISTINCT table_name, t_id,
       CASE WHEN document IS NULL OR other IS NULL THEN 'null_end'
            WHEN NOT other_exists THEN 'dangling'
            WHEN document NOT IN (SELECT t_id FROM legal_document) THEN 'dangling'
            WHEN t_id > min(t_id) OVER (PARTITION BY table_name, document, other) THEN 'repeat'
            ELSE 'kept' END AS outcome,
       count(*) OVER (PARTITION BY table_name, t_id) AS copies
FROM pairs
