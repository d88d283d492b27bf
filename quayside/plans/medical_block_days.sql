-- Medical-certificate block days of March 2015 per active worker; open ones run to 2015-10-26.
WITH cur AS (
    SELECT * FROM (
        SELECT o.*, row_number() OVER (PARTITION BY ocorrencia ORDER BY registrado DESC) AS rn
        FROM ocorrencia o) v
    WHERE rn = 1
      AND inicio >= TIMESTAMP '2015-03-01 00:00:00'
      AND (termino <= TIMESTAMP '2015-03-31 00:00:00' OR termino IS NULL)
)
SELECT w.matricula,
       CAST(coalesce((SELECT sum(date_diff('day', CAST(cur.inicio AS DATE),
                                          CAST(coalesce(cur.termino, TIMESTAMP '2015-10-26 00:00:00') AS DATE)))
                      FROM cur JOIN grupo g ON g.grupo = cur.grupo
                      WHERE cur.matricula = w.matricula AND g.aso = 1), 0) AS BIGINT) AS punicoesaso
FROM trabalhador w
WHERE w.efetivo = 1 AND w.excluido = 0
