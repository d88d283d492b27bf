-- Engagements of March 2015 per active worker, as a correlated count.
SELECT w.matricula,
       CAST((SELECT count(*)
             FROM reqfuncao rf JOIN requisicao r ON r.requisicao = rf.requisicao
             WHERE rf.matricula = w.matricula
               AND rf.visualizaquadro = 1 AND r.cancelado = 0
               AND rf.calculado BETWEEN TIMESTAMP '2015-03-01 00:00:00' AND TIMESTAMP '2015-03-31 00:00:00'
       ) AS BIGINT) AS engajamento
FROM trabalhador w
WHERE w.efetivo = 1 AND w.excluido = 0
