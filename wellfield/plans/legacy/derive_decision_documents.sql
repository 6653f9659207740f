WITH decisions AS (
    SELECT if(zone = 'SARE', 'site', 'zone') AS object_class, year(rrb_date)::INT AS decision_year,
           rrbnr, max(rrb_date) AS publiziertab
    FROM legacy_zone
    WHERE archive = 0 AND zone IS NOT NULL
    GROUP BY ALL
), documents AS (
    SELECT *, unnest(['Regierungsratsbeschluss', 'Schutzzonenreglement', 'Schutzzonenplan']) titel
    FROM decisions
)
SELECT object_class, decision_year, rrbnr, titel,
       concat_ws('$', decision_year, rrbnr) AS decision_key,
       if(titel = 'Schutzzonenplan', 'Hinweis', 'Rechtsvorschrift') AS art,
       if(titel = 'Regierungsratsbeschluss', rrbnr::VARCHAR, NULL) AS offiziellenr,
       publiziertab, 'SO' AS kanton, 'inKraft' AS rechtsstatus
FROM documents
