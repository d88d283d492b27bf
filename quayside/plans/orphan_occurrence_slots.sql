-- Current occurrences naming a slot that does not exist.
WITH cur AS (
    SELECT * FROM (
        SELECT o.*, row_number() OVER (PARTITION BY ocorrencia ORDER BY registrado DESC) AS rn
        FROM ocorrencia o) v
    WHERE rn = 1
)
SELECT ocorrencia, matricula, grupo, cfuncao
FROM cur
WHERE cfuncao IS NOT NULL AND NOT EXISTS (SELECT 1 FROM reqfuncao rf WHERE rf.cfuncao = cur.cfuncao)
