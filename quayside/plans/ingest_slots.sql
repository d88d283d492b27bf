-- One copy per slot, for slots whose request is on file and whose function is on file or NULL.
SELECT DISTINCT cfuncao, requisicao, funcao, matricula, calculado, visualizaquadro
FROM reqfuncao rf
WHERE rf.requisicao IN (SELECT requisicao FROM requisicao)
  AND (rf.funcao IS NULL OR rf.funcao IN (SELECT funcao FROM funcao))
