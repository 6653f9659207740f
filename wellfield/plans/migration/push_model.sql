WITH cells (load_order, table_name, t_id, nulls) AS (
    SELECT 1, 'legal_status', t_id,
        [t_id IS NULL, rechtsstatus IS NULL, rechtskraftdatum IS NULL, bemerkungen IS NULL,
         bemerkungen_lang IS NULL, kantonalerstatus IS NULL, kantonalerstatus_lang IS NULL]
    FROM legal_status
    UNION ALL SELECT 2, 'protection_site', t_id,
        [t_id IS NULL, identifikator IS NULL, geometrie IS NULL, bemerkungen IS NULL,
         bemerkungen_lang IS NULL, typ IS NULL, istaltrechtlich IS NULL, astatus IS NULL]
    FROM protection_site
    UNION ALL SELECT 3, 'protection_zone', t_id,
        [t_id IS NULL, identifikator IS NULL, geometrie IS NULL, bemerkungen IS NULL,
         bemerkungen_lang IS NULL, typ IS NULL, kantonaletypbezeichnung IS NULL,
         kantonaletypbezeichnung_lang IS NULL, istaltrechtlich IS NULL, astatus IS NULL]
    FROM protection_zone
    UNION ALL SELECT 4, 'legal_document', t_id,
        [t_id IS NULL, art IS NULL, titel IS NULL, offiziellertitel IS NULL, abkuerzung IS NULL,
         offiziellenr IS NULL, kanton IS NULL, gemeinde IS NULL, publiziertab IS NULL,
         rechtsstatus IS NULL, textimweb IS NULL, dokument IS NULL]
    FROM legal_document
    UNION ALL SELECT 5, 'protection_sector', t_id,
        [t_id IS NULL, identifikator IS NULL, geometrie IS NULL, typ IS NULL,
         kantonaletypbezeichnung IS NULL, kantonaletypbezeichnung_lang IS NULL,
         bemerkungen IS NULL, bemerkungen_lang IS NULL]
    FROM protection_sector
    UNION ALL SELECT 6, 'site_document', t_id,
        [t_id IS NULL, rechtsvorschrift IS NULL, site_id IS NULL]
    FROM site_document
    UNION ALL SELECT 7, 'zone_document', t_id,
        [t_id IS NULL, rechtsvorschrift IS NULL, zone_id IS NULL]
    FROM zone_document
), model (load_order, table_name) AS (
    VALUES (1, 'legal_status'), (2, 'protection_site'), (3, 'protection_zone'),
           (4, 'legal_document'), (5, 'protection_sector'), (6, 'site_document'),
           (7, 'zone_document')
)
SELECT table_name, load_order, count(t_id) AS row_count,
       coalesce(sum(list_sum(nulls::INT[])), 0)::BIGINT AS null_cells,
       max(t_id) AS max_id, (SELECT max(t_id) + 1 FROM cells) AS next_key
FROM model LEFT JOIN cells USING (load_order, table_name)
GROUP BY table_name, load_order
