SELECT 'legal_status' AS table_name, s.t_id, rechtskraftdatum AS legal_date
FROM legal_status s
ANTI JOIN protection_zone z ON z.astatus = s.t_id
ANTI JOIN protection_site a ON a.astatus = s.t_id
UNION ALL
SELECT 'legal_document', d.t_id, publiziertab
FROM legal_document d
ANTI JOIN zone_document z ON z.rechtsvorschrift = d.t_id
ANTI JOIN site_document a ON a.rechtsvorschrift = d.t_id
ANTI JOIN document_hint origin ON origin.ursprung = d.t_id
ANTI JOIN document_hint target ON target.hinweis = d.t_id
