WITH links AS (
    SELECT 'protection_zone' AS layer, zone_id AS object_id, rechtsvorschrift FROM zone_document
    UNION ALL SELECT 'protection_site', site_id, rechtsvorschrift FROM site_document
), objects AS (
    SELECT 'protection_zone' AS layer, t_id AS object_id FROM protection_zone
    UNION ALL SELECT 'protection_site', t_id FROM protection_site
)
SELECT layer, object_id AS t_id, count(*) AS doc_count,
       count(DISTINCT offiziellertitel) AS title_count, count(DISTINCT textimweb) AS url_count,
       title_count + url_count < 2 * doc_count AS is_open
FROM objects JOIN links USING (layer, object_id)
JOIN legal_document d ON d.t_id = rechtsvorschrift AND d.art != 'Hinweis'
GROUP BY layer, object_id
