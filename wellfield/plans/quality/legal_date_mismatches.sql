WITH decided AS (
    SELECT zone_id, list(publiziertab) AS dates
    FROM zone_document JOIN legal_document d ON d.t_id = rechtsvorschrift
    WHERE titel = 'Regierungsratsbeschluss' AND publiziertab IS NOT NULL
    GROUP BY zone_id
)
SELECT z.t_id AS zone_id, rechtskraftdatum, list_min(dates) AS first_decision,
       coalesce(istaltrechtlich != (year(rechtskraftdatum) < 2001), false) AS flag_differs,
       coalesce(NOT list_contains(dates, rechtskraftdatum), false) AS date_differs
FROM protection_zone z
JOIN legal_status s ON s.t_id = z.astatus
LEFT JOIN decided ON decided.zone_id = z.t_id
WHERE rechtskraftdatum IS NOT NULL AND (flag_differs OR date_differs)
