-- Distinct pointers whose worker does not hold the pointed queue number.
SELECT a.data, a.parede, a.cambio, a.chamada, a.numero, a.matricula,
       (SELECT count(DISTINCT c.matricula) FROM cambios c
        WHERE c.cambio = a.cambio AND c.chamada = a.chamada AND c.numero = a.numero) AS holders
FROM (SELECT DISTINCT * FROM agulhado) a
WHERE NOT EXISTS (SELECT 1 FROM cambios c
                  WHERE c.cambio = a.cambio AND c.chamada = a.chamada AND c.numero = a.numero
                    AND c.matricula = a.matricula)
