-- Per rotation list and month of 2014-2015: round-1 members, members engaged, slots they held
-- on visible live requests of the list's functions, and the least and most any member held.
WITH members AS (
    SELECT DISTINCT cambio, matricula FROM cambios WHERE chamada = 1
), months AS (
    SELECT CAST(year(d) AS INT) AS ano, CAST(month(d) AS INT) AS mes
    FROM (SELECT unnest(generate_series(DATE '2014-01-01', DATE '2015-12-01', INTERVAL 1 MONTH)) AS d)
), held AS (
    SELECT f.cambio, rf.matricula, CAST(year(r.dia) AS INT) AS ano, CAST(month(r.dia) AS INT) AS mes, count(*) AS n
    FROM reqfuncao rf
    JOIN requisicao r ON r.requisicao = rf.requisicao
    JOIN funcao f ON f.funcao = rf.funcao
    WHERE rf.visualizaquadro = 1 AND r.cancelado = 0 AND r.periodo IS NOT NULL
      AND f.categoria IN (24, 28, 43) AND f.cambio IS NOT NULL AND rf.matricula IS NOT NULL
    GROUP BY ALL
), grid AS (
    SELECT m.cambio, m.matricula, mo.ano, mo.mes, coalesce(h.n, 0) AS n
    FROM members m CROSS JOIN months mo
    LEFT JOIN held h ON h.cambio = m.cambio AND h.matricula = m.matricula AND h.ano = mo.ano AND h.mes = mo.mes
)
SELECT cambio, ano, mes, count(*) AS members,
       CAST(sum(CASE WHEN n > 0 THEN 1 ELSE 0 END) AS BIGINT) AS engaged,
       CAST(sum(n) AS BIGINT) AS slots, CAST(min(n) AS BIGINT) AS min_slots, CAST(max(n) AS BIGINT) AS max_slots
FROM grid
GROUP BY cambio, ano, mes
