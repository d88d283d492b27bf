-- Visible slots on live requests and how many were filled, per function and month of the request day.
SELECT rf.funcao, CAST(year(r.dia) AS INT) AS ano, CAST(month(r.dia) AS INT) AS mes,
       count(*) AS slots, count(rf.matricula) AS filled
FROM reqfuncao rf JOIN requisicao r ON r.requisicao = rf.requisicao
WHERE rf.visualizaquadro = 1 AND r.cancelado = 0
GROUP BY ALL
