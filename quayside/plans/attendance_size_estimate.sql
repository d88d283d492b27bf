-- Active worker numbers x 4 roll calls x 30 days.
SELECT CAST(count(matricula) * 4 * 30 AS BIGINT) AS n
FROM trabalhador
WHERE efetivo = 1 AND excluido = 0
