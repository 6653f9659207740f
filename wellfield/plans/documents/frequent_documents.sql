WITH links AS (
    SELECT rechtsvorschrift FROM zone_document UNION ALL SELECT rechtsvorschrift FROM site_document
)
SELECT rechtsvorschrift AS document_id, count(*) AS links
FROM links
WHERE rechtsvorschrift IS NOT NULL
GROUP BY ALL
HAVING 100 * count(*) >= (SELECT count(rechtsvorschrift) FROM links)
