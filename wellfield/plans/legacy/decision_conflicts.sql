SELECT if(zone = 'SARE', 'site', 'zone') AS object_class,
       concat_ws('$', year(rrb_date), rrbnr) AS decision_key,
       count(*) AS features,
       count(DISTINCT (year(rrb_date), rrbnr)) AS decisions,
       count(DISTINCT rrb_date) AS dates,
       min(rrb_date) AS first_date,
       max(rrb_date) AS last_date,
       least(count(rrb_date), count(rrbnr)) < count(*) AS incomplete
FROM legacy_zone
WHERE archive = 0 AND zone IS NOT NULL
GROUP BY object_class, decision_key
HAVING incomplete OR dates > 1
