-- Queue numbers held by two or more distinct workers on one list and call round.
SELECT cambio, chamada, numero, count(DISTINCT matricula) AS workers
FROM cambios
GROUP BY cambio, chamada, numero
HAVING count(DISTINCT matricula) >= 2
