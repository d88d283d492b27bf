-- In-period group-6 occurrences of March 2015 per active worker, counted as rows.
WITH cur AS (
    SELECT * FROM (
        SELECT o.*, row_number() OVER (PARTITION BY ocorrencia ORDER BY registrado DESC) AS rn
        FROM ocorrencia o) v
    WHERE rn = 1
      AND inicio >= TIMESTAMP '2015-03-01 00:00:00'
      AND (termino <= TIMESTAMP '2015-03-31 00:00:00' OR termino IS NULL)
)
SELECT w.matricula,
       CAST((SELECT count(*) FROM cur WHERE cur.matricula = w.matricula AND cur.grupo = 6) AS BIGINT) AS afastamentoinss
FROM trabalhador w
WHERE w.efetivo = 1 AND w.excluido = 0
