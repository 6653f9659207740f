SELECT DISTINCT
    concat_ws('/', year(decision.publiziertab), decision.offiziellenr) AS rrb_nr,
    d.t_id AS document_id, d.titel, d.textimweb, d.offiziellertitel, d.publiziertab,
    d.offiziellenr, d.art, d.rechtsstatus
FROM legal_document decision
JOIN zone_document enacts ON enacts.rechtsvorschrift = decision.t_id
JOIN zone_document link ON link.zone_id = enacts.zone_id
JOIN legal_document d ON d.t_id = link.rechtsvorschrift
WHERE decision.titel = 'Regierungsratsbeschluss'
