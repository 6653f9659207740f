WITH links AS (
    SELECT 'protection_zone' AS layer, zone_id AS object_id, rechtsvorschrift FROM zone_document
    UNION ALL SELECT 'protection_site', site_id, rechtsvorschrift FROM site_document
), objects AS (
    SELECT 'protection_zone' AS layer, t_id AS object_id FROM protection_zone
    UNION ALL SELECT 'protection_site', t_id FROM protection_site
)
SELECT o.layer, o.object_id AS t_id,
       CASE WHEN count(l.object_id) = 0 THEN 'no_link'
            WHEN count(d.t_id) = 0 THEN 'no_document'
            ELSE 'only_hints' END AS reason,
       count(l.object_id) AS links
FROM objects o
LEFT JOIN links l ON l.layer = o.layer AND l.object_id = o.object_id
LEFT JOIN legal_document d ON d.t_id = l.rechtsvorschrift
GROUP BY o.layer, o.object_id
HAVING count(*) FILTER (d.art != 'Hinweis') = 0
