WITH links (table_name, t_id, document_id, object_id) AS (
    SELECT 'zone_document', * FROM zone_document
    UNION ALL SELECT 'site_document', * FROM site_document
)
SELECT table_name, document_id, object_id, min(t_id) AS t_id, count(*) AS deliveries
FROM links
WHERE document_id IS NOT NULL AND object_id IS NOT NULL
GROUP BY ALL
