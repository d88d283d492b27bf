WITH engaged AS (
    SELECT w.categoria, s.funcao, CAST(year(s.calculado) AS INT) AS ano, CAST(month(s.calculado) AS INT) AS mes, s.matricula
    FROM reqfuncao s
    JOIN requisicao r ON r.requisicao = s.requisicao AND r.cancelado = 0
    JOIN trabalhador w ON w.matricula = s.matricula AND w.efetivo = 1 AND w.excluido = 0
    WHERE s.visualizaquadro = 1 AND s.calculado >= '2014-01-01' AND s.calculado < '2016-01-01'
      AND s.calculado <= CAST(last_day(s.calculado) AS TIMESTAMP)
)
SELECT categoria, funcao, ano, mes, CAST(grouping(categoria) AS INT) AS all_categories, CAST(grouping(funcao) AS INT) AS all_functions,
       CAST(grouping(ano) AS INT) AS all_months, count(*) AS engagements, count(DISTINCT matricula) AS workers
FROM engaged
GROUP BY CUBE (categoria, funcao, (ano, mes))
