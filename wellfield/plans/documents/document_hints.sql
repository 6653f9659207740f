SELECT ursprung, hinweis, origin.titel AS origin_titel, hint.art AS hint_art,
       hint.titel AS hint_titel, hint.offiziellertitel AS hint_offiziellertitel,
       hint.textimweb AS hint_textimweb, count(*) AS hint_rows
FROM document_hint
JOIN legal_document origin ON origin.t_id = ursprung
JOIN legal_document hint ON hint.t_id = hinweis
GROUP BY ALL
