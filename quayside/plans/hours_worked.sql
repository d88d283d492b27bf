-- Hours of March 2015 per active worker: six per settled slot.
SELECT w.matricula,
       CAST(6 * (SELECT count(*) FROM reqfuncao rf
                 WHERE rf.matricula = w.matricula
                   AND rf.calculado BETWEEN TIMESTAMP '2015-03-01 00:00:00' AND TIMESTAMP '2015-03-31 00:00:00'
       ) AS BIGINT) AS horatrabalhadas
FROM trabalhador w
WHERE w.efetivo = 1 AND w.excluido = 0
