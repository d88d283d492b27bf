-- Qualifications of workers on file with a call round of at least 1 or NULL, repeats kept.
SELECT matricula, funcao, habilitado, chamada
FROM habilitacao h
WHERE h.matricula IN (SELECT matricula FROM trabalhador)
  AND (h.chamada IS NULL OR h.chamada >= 1)
