-- Requests with a present, unique id, a day, a shift of 1-4 or NULL and a 0/1/NULL cancel code.
SELECT requisicao, dia, periodo, cancelado
FROM (SELECT *, count(*) OVER (PARTITION BY requisicao) AS k FROM requisicao) r
WHERE requisicao IS NOT NULL AND dia IS NOT NULL AND k = 1
  AND (periodo IS NULL OR periodo BETWEEN 1 AND 4) AND (cancelado IS NULL OR cancelado IN (0, 1))
