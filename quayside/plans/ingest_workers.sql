-- Workers with a present, unique matricula and 0/1/NULL status flags.
SELECT matricula, nome, categoria, efetivo, excluido
FROM (SELECT *, count(*) OVER (PARTITION BY matricula) AS k FROM trabalhador) w
WHERE matricula IS NOT NULL AND k = 1
  AND (efetivo IS NULL OR efetivo IN (0, 1)) AND (excluido IS NULL OR excluido IN (0, 1))
