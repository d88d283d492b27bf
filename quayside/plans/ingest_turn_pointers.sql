-- One pointer per list, call round and roll call, for roll calls 1-4.
SELECT DISTINCT data, parede, cambio, chamada, numero, matricula
FROM agulhado
WHERE parede BETWEEN 1 AND 4
