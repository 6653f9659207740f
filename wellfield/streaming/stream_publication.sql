WITH lists AS (
    SELECT zone_id, list(t_id ORDER BY t_id) AS document_ids,
           list(textimweb ORDER BY t_id) FILTER (textimweb IS NOT NULL) AS urls
    FROM (SELECT DISTINCT zone_id, rechtsvorschrift FROM zone_document)
    JOIN legal_document ON t_id = rechtsvorschrift
    GROUP BY zone_id
)
SELECT z.t_id, typ, rechtskraftdatum,
       ifnull(document_ids, []) AS document_ids, ifnull(urls, []) AS urls
FROM protection_zone z
LEFT JOIN legal_status s ON s.t_id = z.astatus
LEFT JOIN lists ON zone_id = z.t_id
