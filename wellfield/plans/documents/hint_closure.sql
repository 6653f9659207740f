WITH RECURSIVE hints AS (
    SELECT DISTINCT ursprung, hinweis
    FROM document_hint
    WHERE ursprung IN (SELECT t_id FROM legal_document)
      AND hinweis IN (SELECT t_id FROM legal_document)
), paths (origin_id, reached_id, hops) USING KEY (origin_id, reached_id) AS (
    SELECT ursprung, hinweis, 1 FROM hints
    UNION ALL
    SELECT DISTINCT last.origin_id, hinweis, last.hops + 1
    FROM paths last
    JOIN hints ON ursprung = last.reached_id
    ANTI JOIN recurring.paths known
        ON known.origin_id = last.origin_id AND known.reached_id = hinweis
)
SELECT origin_id, reached_id, hops, art AS reached_art
FROM paths JOIN legal_document ON t_id = reached_id
WHERE origin_id != reached_id
