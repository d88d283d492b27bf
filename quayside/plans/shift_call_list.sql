-- Workers within each list's vacancies for every shift of October 2015.
WITH demand AS (
    SELECT r.dia, r.periodo, f.cambio, count(*) AS vagas
    FROM reqfuncao rf
    JOIN requisicao r ON r.requisicao = rf.requisicao
    JOIN funcao f ON f.funcao = rf.funcao
    WHERE rf.visualizaquadro = 1 AND r.cancelado = 0 AND f.categoria IN (24, 28, 43)
      AND r.dia BETWEEN DATE '2015-10-01' AND DATE '2015-10-31' AND f.cambio IS NOT NULL
      AND r.periodo BETWEEN 1 AND 4
    GROUP BY r.dia, r.periodo, f.cambio
), calls AS (
    SELECT DISTINCT d.dia, d.periodo, d.cambio, d.vagas, a.numero AS k
    FROM demand d JOIN agulhado a
      ON a.data = d.dia AND a.parede = d.periodo AND a.cambio = d.cambio AND a.chamada = 1
), queue AS (
    SELECT k.dia, k.periodo, k.cambio, k.vagas, c.matricula, c.numero,
           row_number() OVER (PARTITION BY k.dia, k.periodo, k.cambio ORDER BY c.numero, c.matricula) AS vaga
    FROM calls k JOIN cambios c ON c.cambio = k.cambio AND c.chamada = 1 AND c.numero >= k.k
)
SELECT dia, periodo, cambio, vaga, matricula, numero
FROM queue
WHERE vaga <= vagas
