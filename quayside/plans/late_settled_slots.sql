-- Slots per month of the request day, and those settled in a later calendar month.
SELECT CAST(year(r.dia) AS INT) AS ano, CAST(month(r.dia) AS INT) AS mes, count(*) AS slots,
       CAST(sum(CASE WHEN date_trunc('month', rf.calculado) > date_trunc('month', r.dia) THEN 1 ELSE 0 END) AS BIGINT) AS late
FROM reqfuncao rf JOIN requisicao r ON r.requisicao = rf.requisicao
WHERE rf.calculado IS NOT NULL
GROUP BY ALL
