-- For every worker on an October 2015 call list: did that worker take a visible slot of any function
-- of that list, whatever its category, in that shift.
WITH slots AS (
    SELECT r.dia, r.periodo, f.cambio, rf.matricula
    FROM reqfuncao rf
    JOIN requisicao r ON r.requisicao = rf.requisicao
    JOIN funcao f ON f.funcao = rf.funcao
    WHERE rf.visualizaquadro = 1 AND r.cancelado = 0 AND f.categoria IN (24, 28, 43)
), demand AS (
    SELECT dia, periodo, cambio, count(*) AS vagas FROM slots
    WHERE dia BETWEEN DATE '2015-10-01' AND DATE '2015-10-31' AND cambio IS NOT NULL AND periodo BETWEEN 1 AND 4
    GROUP BY dia, periodo, cambio
), calls AS (
    SELECT DISTINCT d.dia, d.periodo, d.cambio, d.vagas, a.numero AS k
    FROM demand d JOIN agulhado a
      ON a.data = d.dia AND a.parede = d.periodo AND a.cambio = d.cambio AND a.chamada = 1
), queue AS (
    SELECT k.dia, k.periodo, k.cambio, k.vagas, c.matricula,
           row_number() OVER (PARTITION BY k.dia, k.periodo, k.cambio ORDER BY c.numero, c.matricula) AS vaga
    FROM calls k JOIN cambios c ON c.cambio = k.cambio AND c.chamada = 1 AND c.numero >= k.k
)
SELECT q.dia, q.periodo, q.cambio, q.vaga, q.matricula,
       CAST(EXISTS (SELECT 1
                    FROM reqfuncao rf
                    JOIN requisicao r ON r.requisicao = rf.requisicao
                    JOIN funcao f ON f.funcao = rf.funcao
                    WHERE rf.visualizaquadro = 1 AND r.cancelado = 0
                      AND r.dia = q.dia AND r.periodo = q.periodo AND f.cambio = q.cambio
                      AND rf.matricula = q.matricula) AS INT) AS engaged
FROM queue q
WHERE q.vaga <= q.vagas
