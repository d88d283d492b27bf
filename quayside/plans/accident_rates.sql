WITH slots AS (
    SELECT DISTINCT s.cfuncao, s.funcao, CAST(year(r.dia) AS INT) AS ano, CAST(month(r.dia) AS INT) AS mes
    FROM reqfuncao s JOIN requisicao r ON r.requisicao = s.requisicao AND r.cancelado = 0
    WHERE s.matricula IS NOT NULL
), accidents AS (
    SELECT DISTINCT o.ocorrencia, o.cfuncao, greatest(0, date_diff('day', CAST(o.inicio AS DATE), coalesce(CAST(o.termino AS DATE), DATE '2015-12-31'))) AS lost
    FROM ocorrencia o
    WHERE o.registrado = (SELECT max(registrado) FROM ocorrencia p WHERE p.ocorrencia = o.ocorrencia) AND o.grupo = 45
), sums AS (
    SELECT s.funcao, s.ano, s.mes, 6 * count(DISTINCT s.cfuncao) AS horas, count(a.ocorrencia) AS accidents,
           CAST(coalesce(sum(a.lost), 0) AS BIGINT) AS lost_days
    FROM slots s LEFT JOIN accidents a ON a.cfuncao = s.cfuncao
    GROUP BY s.funcao, s.ano, s.mes
)
SELECT *, accidents * 1e6 / horas AS accident_rate, lost_days * 1e6 / horas AS severity_rate FROM sums
