WITH links AS (
    SELECT 'protection_zone' AS layer, zone_id AS object_id, rechtsvorschrift FROM zone_document
    UNION ALL SELECT 'protection_site', site_id, rechtsvorschrift FROM site_document
), objects AS (
    SELECT 'protection_zone' AS layer, t_id AS object_id FROM protection_zone
    UNION ALL SELECT 'protection_site', t_id FROM protection_site
), blocks AS (
    SELECT DISTINCT layer, object_id, d.t_id AS document_id
    FROM objects JOIN links USING (layer, object_id)
    JOIN legal_document d ON d.t_id = rechtsvorschrift AND d.art != 'Hinweis'
    QUALIFY count(offiziellertitel) OVER (PARTITION BY layer, object_id, offiziellertitel) != 1
         OR count(textimweb) OVER (PARTITION BY layer, object_id, textimweb) != 1
), counted AS (
    SELECT document_id, count(*) OVER (PARTITION BY layer, object_id) AS blockers FROM blocks
)
SELECT document_id, row_number() OVER (ORDER BY count(*) DESC, document_id)::INT AS place,
       count(*) AS objects, count(*) FILTER (blockers = 1) AS sole_blocker
FROM counted
GROUP BY document_id
QUALIFY place <= 100
