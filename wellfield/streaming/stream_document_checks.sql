WITH checked AS (
    SELECT t_id,
           if(art IS NULL OR titel IS NULL OR publiziertab IS NULL OR rechtsstatus IS NULL
              OR textimweb IS NULL, ['required'], [])
           || if(titel NOT IN ('Regierungsratsbeschluss', 'Schutzzonenreglement',
                               'Schutzzonenplan', '_ANDERE'), ['kind'], [])
           || if(gemeinde < 1 OR gemeinde > 9999, ['range'], [])
           || if(count(textimweb) OVER (PARTITION BY textimweb) > 1, ['duplicate_url'], [])
               AS faults
    FROM legal_document
)
SELECT t_id, faults, len(faults) = 0 AS accepted FROM checked
