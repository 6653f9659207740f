WITH mapping AS (
    SELECT t_id AS document,
           if(textimweb IS NULL, t_id, min(t_id) OVER duplicates) AS survivor
    FROM legal_document
    WINDOW duplicates AS
        (PARTITION BY art, titel, offiziellertitel, offiziellenr, publiziertab, textimweb)
), links (document, zone_id, site_id) AS (
    SELECT rechtsvorschrift, zone_id, NULL FROM zone_document
    UNION ALL SELECT rechtsvorschrift, NULL, site_id FROM site_document
)
SELECT survivor AS t_id, count(DISTINCT document) - 1 AS merged,
       count(DISTINCT zone_id) AS zones, count(DISTINCT site_id) AS sites
FROM mapping LEFT JOIN links USING (document)
GROUP BY survivor
