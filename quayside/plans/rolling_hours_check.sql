WITH shifts AS (
    SELECT DISTINCT s.matricula, r.dia, r.periodo
    FROM reqfuncao s JOIN requisicao r USING (requisicao)
    WHERE s.matricula IS NOT NULL AND s.visualizaquadro = 1 AND r.cancelado = 0 AND r.periodo BETWEEN 1 AND 4
)
SELECT d.matricula, d.dia, 6 * count(*) AS horas
FROM (SELECT DISTINCT matricula, dia FROM shifts) d
JOIN shifts s ON s.matricula = d.matricula AND s.dia BETWEEN d.dia - 6 AND d.dia
GROUP BY d.matricula, d.dia
HAVING 6 * count(*) > 44
