WITH RECURSIVE hints AS (
    SELECT DISTINCT ursprung, hinweis
    FROM document_hint
    WHERE ursprung IN (SELECT t_id FROM legal_document)
      AND hinweis IN (SELECT t_id FROM legal_document)
), links AS (
    SELECT 'protection_zone' AS layer, zone_id AS object_id, rechtsvorschrift FROM zone_document
    UNION ALL SELECT 'protection_site', site_id, rechtsvorschrift FROM site_document
), objects AS (
    SELECT 'protection_zone' AS layer, t_id AS object_id FROM protection_zone
    UNION ALL SELECT 'protection_site', t_id FROM protection_site
), depends (layer, object_id, document_id, direct) AS (
    SELECT layer, object_id, rechtsvorschrift, true FROM links JOIN objects USING (layer, object_id)
    UNION SELECT layer, object_id, hinweis, false FROM depends JOIN hints ON ursprung = document_id
)
SELECT t_id AS document_id,
       count(*) FILTER (direct) AS direct_objects,
       count(DISTINCT object_id) FILTER (layer = 'protection_zone') AS zones,
       count(DISTINCT object_id) FILTER (layer = 'protection_site') AS sites
FROM legal_document LEFT JOIN depends ON document_id = t_id
GROUP BY t_id
