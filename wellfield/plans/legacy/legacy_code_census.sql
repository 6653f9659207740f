WITH codes (source_table, attribute, raw_code, known) AS (
    SELECT 'legacy_zone', 'zone', zone,
           MAP {'GZ1': 'S1', 'GZ2': 'S2', 'GZ2B': 'S2', 'GZ3': 'S3'}[trim(zone, ' ')]
    FROM legacy_zone WHERE archive = 0 AND zone != 'SARE'
    UNION ALL
    SELECT 'legacy_inflow', 'typ', typ, MAP {'Zo': 'Zo', 'Zu': 'Zu'}[trim(typ, ' ')]
    FROM legacy_inflow WHERE archive = 0 AND im_kanton = 1
    UNION ALL
    SELECT 'legacy_sector', 'zone', zone, MAP {'B': 'UB', 'O': 'Ao', 'U': 'Au'}[trim(zone, ' ')]
    FROM legacy_sector WHERE archive = 0
)
SELECT source_table, raw_code,
       ifnull(known, format('Umbauproblem: Nicht behandelte Codierung von Attibut [{}]', attribute))
           AS typ,
       known IS NOT NULL AS mapped, count(*) AS features
FROM codes
GROUP BY ALL
