-- Workplace-safety classes with enrolments and distinct enrolled workers.
SELECT t.curso_turma, t.curso, t.inicio,
       (SELECT count(*) FROM curso_turma_alunos a WHERE a.curso_turma = t.curso_turma) AS enrolments,
       (SELECT count(DISTINCT a.matricula) FROM curso_turma_alunos a WHERE a.curso_turma = t.curso_turma) AS workers
FROM curso_turma t
WHERE t.curso IN (SELECT curso FROM curso WHERE tipocurso = 1)
