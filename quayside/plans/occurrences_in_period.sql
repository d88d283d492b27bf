-- Current occurrence versions counting for March 2015.
SELECT ocorrencia, matricula, grupo, cfuncao, inicio, termino, registrado, observacao
FROM (
    SELECT o.*, row_number() OVER (PARTITION BY ocorrencia ORDER BY registrado DESC) AS rn
    FROM ocorrencia o
) v
WHERE rn = 1
  AND inicio >= TIMESTAMP '2015-03-01 00:00:00'
  AND (termino <= TIMESTAMP '2015-03-31 00:00:00' OR termino IS NULL)
