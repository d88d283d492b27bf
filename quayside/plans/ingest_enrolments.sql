-- Enrolments in classes on file of workers on file, repeats kept.
SELECT curso_turma, matricula
FROM curso_turma_alunos a
WHERE a.curso_turma IN (SELECT curso_turma FROM curso_turma)
  AND a.matricula IN (SELECT matricula FROM trabalhador)
