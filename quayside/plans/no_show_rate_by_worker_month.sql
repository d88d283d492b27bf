-- Months of 2014-2015 in which an active worker had a no-show: engagements and no-shows under the
-- scorecard's rules, and no-shows per 100 engagements truncated to four decimals (NULL without engagements).
WITH m AS (
    SELECT CAST(year(d) AS INT) AS ano, CAST(month(d) AS INT) AS mes,
           CAST(d AS TIMESTAMP) AS ts_start, CAST(last_day(d) AS TIMESTAMP) AS ts_end
    FROM (SELECT unnest(generate_series(DATE '2014-01-01', DATE '2015-12-01', INTERVAL 1 MONTH)) AS d)
), cur AS (
    SELECT * FROM (
        SELECT o.*, row_number() OVER (PARTITION BY ocorrencia ORDER BY registrado DESC) AS rn
        FROM ocorrencia o) v
    WHERE rn = 1
), g AS (
    SELECT m.ano, m.mes, w.matricula,
        (SELECT count(*) FROM reqfuncao rf JOIN requisicao r ON r.requisicao = rf.requisicao
         WHERE rf.matricula = w.matricula AND rf.visualizaquadro = 1 AND r.cancelado = 0
           AND rf.calculado BETWEEN m.ts_start AND m.ts_end) AS engajamento,
        (SELECT count(*) FROM cur JOIN reqfuncao rf ON rf.cfuncao = cur.cfuncao
         WHERE cur.matricula = w.matricula AND cur.grupo = 46
           AND cur.inicio >= m.ts_start AND (cur.termino <= m.ts_end OR cur.termino IS NULL)) AS faltaengajado
    FROM trabalhador w CROSS JOIN m
    WHERE w.efetivo = 1 AND w.excluido = 0
)
SELECT ano, mes, matricula, CAST(engajamento AS BIGINT) AS engajamento, CAST(faltaengajado AS BIGINT) AS faltaengajado,
       CAST(CASE WHEN engajamento = 0 THEN NULL
                 ELSE CAST((faltaengajado * 1000000) // engajamento AS DECIMAL(38,0)) * 0.0001 END AS DECIMAL(19,4)) AS taxa
FROM g
WHERE faltaengajado > 0
