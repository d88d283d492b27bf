-- For each round-1 pointer of 2015-10-01 shift 1 and each member of its list:
-- places held among the first 5 from the pointer.
WITH starts AS (
    SELECT DISTINCT cambio, numero FROM agulhado
    WHERE data = DATE '2015-10-01' AND parede = 1 AND chamada = 1
), probes AS (
    SELECT s.cambio, s.numero, m.matricula
    FROM starts s JOIN (SELECT DISTINCT cambio, matricula FROM cambios WHERE chamada = 1) m
      ON m.cambio = s.cambio
)
SELECT p.cambio, p.numero, p.matricula, 5 AS vagas,
       (SELECT count(*) FROM (
            SELECT c.matricula,
                   row_number() OVER (ORDER BY c.numero, c.matricula) AS vaga
            FROM cambios c
            WHERE c.cambio = p.cambio AND c.chamada = 1 AND c.numero >= p.numero) q
        WHERE q.vaga BETWEEN 1 AND 5 AND q.matricula = p.matricula) AS n
FROM probes p
