-- Qualification rate of March 2015: qualifications in rounds 1 or 3 per function of the category,
-- truncated to four decimals; NULL when the category has no functions.
WITH q AS (
    SELECT w.matricula, w.categoria,
           (SELECT count(*) FROM habilitacao h
            WHERE h.matricula = w.matricula AND h.chamada IN (1, 3)
              AND h.habilitado BETWEEN TIMESTAMP '2015-03-01 00:00:00' AND TIMESTAMP '2015-03-31 00:00:00') AS q,
           (SELECT count(*) FROM funcao f WHERE f.categoria = w.categoria) AS f
    FROM trabalhador w
    WHERE w.efetivo = 1 AND w.excluido = 0
)
SELECT matricula,
       CAST(CASE WHEN f = 0 THEN NULL
                 ELSE CAST((q * 1000000) // f AS DECIMAL(38,0)) * 0.0001 END AS DECIMAL(19,4)) AS capacitacao
FROM q
