WITH objects AS (
    SELECT 'protection_zone' AS layer, t_id, astatus,
           MAP {'S1': 'S1', 'S2': 'S2', 'S3': 'S3', 'S3_kantonal': 'S3 kantonal'}[typ] AS typ_name
    FROM protection_zone
    UNION ALL
    SELECT 'protection_site', t_id, astatus, if(typ = 'Areal', typ, NULL) FROM protection_site
)
SELECT layer, o.t_id, typ_name, s.t_id IS NOT NULL AS status_found,
       if(rechtsstatus IN ('inKraft', 'provisorisch', 'aufgehoben'), rechtsstatus, NULL)
           AS status_name,
       rechtskraftdatum, kantonalerstatus
FROM objects o LEFT JOIN legal_status s ON s.t_id = o.astatus
