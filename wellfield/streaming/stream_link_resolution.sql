SELECT DISTINCT l.t_id AS link_id, rechtsvorschrift AS document_id, zone_id,
       CASE WHEN d.t_id IS NULL AND z.t_id IS NULL THEN 'neither'
            WHEN d.t_id IS NULL THEN 'no_document'
            WHEN z.t_id IS NULL THEN 'no_zone'
            ELSE 'resolved' END AS outcome,
       titel, typ
FROM zone_document l
LEFT JOIN legal_document d ON d.t_id = rechtsvorschrift
LEFT JOIN protection_zone z ON z.t_id = zone_id
