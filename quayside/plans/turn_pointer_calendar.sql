-- Round-1 pointers of every roll call whose list has demand in that day and shift.
SELECT a.data, a.parede, a.cambio, a.numero, a.matricula
FROM agulhado a
WHERE a.chamada = 1
  AND EXISTS (
      SELECT 1
      FROM reqfuncao rf
      JOIN requisicao r ON r.requisicao = rf.requisicao
      JOIN funcao f ON f.funcao = rf.funcao
      WHERE rf.visualizaquadro = 1 AND r.cancelado = 0 AND f.categoria IN (24, 28, 43)
        AND r.dia = a.data AND r.periodo = a.parede AND f.cambio = a.cambio)
