-- Workers holding two or more distinct slots on live requests of one day and shift.
SELECT rf.matricula, r.dia, r.periodo, count(DISTINCT rf.cfuncao) AS slots
FROM reqfuncao rf JOIN requisicao r ON r.requisicao = rf.requisicao
WHERE rf.matricula IS NOT NULL AND r.cancelado = 0 AND r.periodo IS NOT NULL
GROUP BY rf.matricula, r.dia, r.periodo
HAVING count(DISTINCT rf.cfuncao) >= 2
