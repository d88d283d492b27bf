-- Pairs of an in-period group-45 occurrence of March 2015 and a slot with its cfuncao, per active worker.
WITH cur AS (
    SELECT * FROM (
        SELECT o.*, row_number() OVER (PARTITION BY ocorrencia ORDER BY registrado DESC) AS rn
        FROM ocorrencia o) v
    WHERE rn = 1
      AND inicio >= TIMESTAMP '2015-03-01 00:00:00'
      AND (termino <= TIMESTAMP '2015-03-31 00:00:00' OR termino IS NULL)
)
SELECT w.matricula,
       CAST((SELECT count(*) FROM cur JOIN reqfuncao rf ON rf.cfuncao = cur.cfuncao
             WHERE cur.matricula = w.matricula AND cur.grupo = 45) AS BIGINT) AS acidentestrabalho
FROM trabalhador w
WHERE w.efetivo = 1 AND w.excluido = 0
