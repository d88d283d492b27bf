-- Request numbers named by slots but not on file.
SELECT requisicao, count(*) AS slots, count(DISTINCT matricula) AS workers
FROM reqfuncao rf
WHERE NOT EXISTS (SELECT 1 FROM requisicao r WHERE r.requisicao = rf.requisicao)
GROUP BY requisicao
