SELECT s.matricula, r.dia, r.periodo, count(DISTINCT s.cfuncao) AS slots
FROM reqfuncao s
JOIN requisicao r ON r.requisicao = s.requisicao
WHERE s.matricula IS NOT NULL AND s.visualizaquadro = 1 AND r.cancelado = 0 AND r.periodo BETWEEN 1 AND 4
  AND NOT EXISTS (SELECT 1 FROM frequencia f WHERE f.matricula = s.matricula AND f.data = r.dia AND f.parede = r.periodo)
GROUP BY s.matricula, r.dia, r.periodo
