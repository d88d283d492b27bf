-- Safety-training rate from March 2015 on: enrolments in safety classes starting on or after
-- 2015-03-01 per such class, truncated to four decimals; 100 when there are no such classes.
WITH s AS (
    SELECT t.curso_turma FROM curso_turma t JOIN curso c ON c.curso = t.curso
    WHERE c.tipocurso = 1 AND t.inicio >= DATE '2015-03-01'
), n AS (SELECT count(*) AS classes FROM s)
SELECT w.matricula,
       CAST(CASE WHEN n.classes = 0 THEN 100
                 ELSE CAST(((SELECT count(*) FROM curso_turma_alunos a
                             WHERE a.matricula = w.matricula AND a.curso_turma IN (SELECT curso_turma FROM s))
                            * 1000000) // n.classes AS DECIMAL(38,0)) * 0.0001 END AS DECIMAL(19,4)) AS cursossegtrabalho
FROM trabalhador w CROSS JOIN n
WHERE w.efetivo = 1 AND w.excluido = 0
