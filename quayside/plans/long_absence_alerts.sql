WITH versions AS (
    SELECT DISTINCT ocorrencia, matricula, grupo, inicio, termino, registrado FROM ocorrencia
), standing AS (
    SELECT *, lead(registrado) OVER (PARTITION BY ocorrencia ORDER BY registrado) AS replaced,
           greatest(registrado, inicio + INTERVAL 720 HOUR) AS due
    FROM versions
), alerts AS (
    SELECT *, row_number() OVER (PARTITION BY ocorrencia ORDER BY due) AS k
    FROM standing
    WHERE matricula IS NOT NULL AND (grupo = 6 OR grupo IN (SELECT grupo FROM grupo WHERE aso = 1))
      AND (termino IS NULL OR termino > due) AND (replaced IS NULL OR due < replaced)
      AND due <= (SELECT max(registrado) FROM ocorrencia)
)
SELECT ocorrencia, matricula, grupo, inicio, due AS alerted_at FROM alerts WHERE k = 1
