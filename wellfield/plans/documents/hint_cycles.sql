WITH RECURSIVE hints AS (
    SELECT DISTINCT ursprung, hinweis
    FROM document_hint
    WHERE ursprung IN (SELECT t_id FROM legal_document)
      AND hinweis IN (SELECT t_id FROM legal_document)
), paths (origin, reached) AS (
    SELECT ursprung, hinweis FROM hints
    UNION SELECT origin, hinweis FROM paths JOIN hints ON ursprung = reached
)
SELECT forth.origin AS document_id, min(forth.reached) AS cycle_id, count(*) AS members
FROM paths forth JOIN paths back ON back.origin = forth.reached AND back.reached = forth.origin
GROUP BY ALL
