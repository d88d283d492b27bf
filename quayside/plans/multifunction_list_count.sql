-- Extra-function list places (call round above 3) per active worker.
SELECT w.matricula,
       CAST((SELECT count(*) FROM cambios c WHERE c.matricula = w.matricula AND c.chamada > 3) AS BIGINT) AS listamulti
FROM trabalhador w
WHERE w.efetivo = 1 AND w.excluido = 0
