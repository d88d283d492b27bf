-- Rows read, loaded and rejected per lookup table: keys must be present and unique, flags 0/1.
WITH f AS (
    SELECT funcao IS NULL OR count(*) OVER (PARTITION BY funcao) > 1 AS bad FROM funcao
), g AS (
    SELECT grupo IS NULL OR count(*) OVER (PARTITION BY grupo) > 1
           OR coalesce(punicao NOT IN (0, 1), false) OR coalesce(epi NOT IN (0, 1), false)
           OR coalesce(aso NOT IN (0, 1), false) AS bad
    FROM grupo
), c AS (
    SELECT curso IS NULL OR count(*) OVER (PARTITION BY curso) > 1 AS bad FROM curso
), t AS (
    SELECT curso_turma IS NULL OR count(*) OVER (PARTITION BY curso_turma) > 1 AS bad FROM curso_turma
), r AS (
    SELECT 'funcao' AS table_name, bad FROM f UNION ALL SELECT 'grupo', bad FROM g
    UNION ALL SELECT 'curso', bad FROM c UNION ALL SELECT 'curso_turma', bad FROM t
)
SELECT table_name, count(*) AS rows_read,
       CAST(sum(CASE WHEN bad THEN 0 ELSE 1 END) AS BIGINT) AS rows_loaded,
       CAST(sum(CASE WHEN bad THEN 1 ELSE 0 END) AS BIGINT) AS rows_rejected
FROM r GROUP BY table_name
