-- Vacancies per list for every day and shift.
SELECT r.dia, r.periodo, f.cambio, count(*) AS vagas
FROM reqfuncao rf
JOIN requisicao r ON r.requisicao = rf.requisicao
JOIN funcao f ON f.funcao = rf.funcao
WHERE rf.visualizaquadro = 1 AND r.cancelado = 0 AND r.periodo IS NOT NULL
  AND f.categoria IN (24, 28, 43)
GROUP BY r.dia, r.periodo, f.cambio
