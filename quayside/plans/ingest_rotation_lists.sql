-- List places on lists some function uses, of workers on file, repeats kept.
SELECT cambio, chamada, numero, matricula
FROM cambios c
WHERE c.cambio IN (SELECT cambio FROM funcao WHERE cambio IS NOT NULL)
  AND c.matricula IN (SELECT matricula FROM trabalhador)
