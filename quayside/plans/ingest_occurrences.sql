-- One copy per occurrence version, without versions that end before they start.
SELECT DISTINCT ocorrencia, matricula, grupo, cfuncao, inicio, termino, registrado, observacao
FROM ocorrencia
WHERE termino IS NULL OR termino >= inicio
