-- The latest recorded version of every occurrence.
SELECT ocorrencia, matricula, grupo, cfuncao, inicio, termino, registrado, observacao
FROM (
    SELECT o.*, row_number() OVER (PARTITION BY ocorrencia ORDER BY registrado DESC) AS rn
    FROM ocorrencia o) v
WHERE rn = 1
