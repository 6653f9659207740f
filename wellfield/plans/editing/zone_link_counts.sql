SELECT t_id, typ, (SELECT count(*) FROM zone_document WHERE zone_id = z.t_id) AS num_docs
FROM protection_zone z
