-- Current occurrences per kind and month of inicio.
WITH cur AS (
    SELECT * FROM (
        SELECT o.*, row_number() OVER (PARTITION BY ocorrencia ORDER BY registrado DESC) AS rn
        FROM ocorrencia o) v
    WHERE rn = 1
)
SELECT grupo, CAST(year(inicio) AS INT) AS ano, CAST(month(inicio) AS INT) AS mes,
       count(*) AS occurrences, count(DISTINCT matricula) AS workers,
       CAST(sum(CASE WHEN termino IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS open
FROM cur
GROUP BY ALL
