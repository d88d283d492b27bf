-- Visible slots on live requests of 2015-10-15, shift 1, for categories 24, 28 and 43.
SELECT rf.requisicao, rf.cfuncao, rf.funcao, rf.matricula, f.cambio
FROM reqfuncao rf
JOIN requisicao r ON r.requisicao = rf.requisicao
JOIN funcao f ON f.funcao = rf.funcao
WHERE rf.visualizaquadro = 1 AND r.dia = DATE '2015-10-15' AND r.periodo = 1 AND r.cancelado = 0
  AND f.categoria IN (24, 28, 43)
