-- Vacancies per rotation list on 2015-10-15, shift 1.
SELECT f.cambio, count(*) AS vagas
FROM reqfuncao rf
JOIN requisicao r ON r.requisicao = rf.requisicao
JOIN funcao f ON f.funcao = rf.funcao
WHERE rf.visualizaquadro = 1 AND r.dia = DATE '2015-10-15' AND r.periodo = 1 AND r.cancelado = 0
  AND f.categoria IN (24, 28, 43)
GROUP BY f.cambio
