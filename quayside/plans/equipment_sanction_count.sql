-- In-period occurrences of March 2015 whose kind has epi = 1, per active worker.
WITH cur AS (
    SELECT * FROM (
        SELECT o.*, row_number() OVER (PARTITION BY ocorrencia ORDER BY registrado DESC) AS rn
        FROM ocorrencia o) v
    WHERE rn = 1
      AND inicio >= TIMESTAMP '2015-03-01 00:00:00'
      AND (termino <= TIMESTAMP '2015-03-31 00:00:00' OR termino IS NULL)
)
SELECT w.matricula,
       CAST((SELECT count(*) FROM cur JOIN grupo g ON g.grupo = cur.grupo
             WHERE cur.matricula = w.matricula AND g.epi = 1) AS BIGINT) AS punicoesepi
FROM trabalhador w
WHERE w.efetivo = 1 AND w.excluido = 0
