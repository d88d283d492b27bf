-- Occurrences in force at 2015-10-26 00:00 and the days each has run.
WITH cur AS (
    SELECT * FROM (
        SELECT o.*, row_number() OVER (PARTITION BY ocorrencia ORDER BY registrado DESC) AS rn
        FROM ocorrencia o) v
    WHERE rn = 1
)
SELECT ocorrencia, matricula, grupo, inicio, termino,
       CAST(date_diff('day', CAST(inicio AS DATE), DATE '2015-10-26') AS INT) AS dias
FROM cur
WHERE inicio <= TIMESTAMP '2015-10-26 00:00:00'
  AND (termino IS NULL OR termino > TIMESTAMP '2015-10-26 00:00:00')
