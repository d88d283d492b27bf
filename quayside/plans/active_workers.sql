-- Workers on the roll and not removed.
SELECT matricula, nome, categoria
FROM trabalhador
WHERE efetivo = 1 AND excluido = 0
