SELECT DISTINCT frequencia, matricula, data, parede
FROM frequencia
WHERE parede BETWEEN 1 AND 4
  AND matricula IN (SELECT matricula FROM trabalhador)
