-- One empty attendance row per active worker, day of October 2015 and roll call 1-4.
SELECT w.matricula, CAST(p.parede AS INT) AS parede, CAST(d.data AS TIMESTAMP) AS data,
       CAST(NULL AS INT) AS situacao, CAST(NULL AS BIGINT) AS requisicao, CAST(NULL AS VARCHAR) AS observacao
FROM trabalhador w
CROSS JOIN (SELECT unnest(generate_series(TIMESTAMP '2015-10-01', TIMESTAMP '2015-10-31', INTERVAL 1 DAY)) AS data) d
CROSS JOIN (SELECT unnest([1, 2, 3, 4]) AS parede) p
WHERE w.efetivo = 1 AND w.excluido = 0
