WITH engaged AS (
    SELECT DISTINCT s.cfuncao, s.matricula, r.dia, r.periodo
    FROM reqfuncao s JOIN requisicao r USING (requisicao)
    WHERE s.matricula IS NOT NULL AND s.visualizaquadro = 1 AND r.cancelado = 0 AND r.periodo IS NOT NULL
), latest AS (
    SELECT * FROM ocorrencia
    QUALIFY row_number() OVER (PARTITION BY ocorrencia ORDER BY registrado DESC) = 1
), audited AS (
    SELECT e.*,
        CASE WHEN EXISTS (SELECT 1 FROM frequencia f WHERE f.matricula = e.matricula AND f.data = e.dia AND f.parede = e.periodo)
             THEN 1 ELSE 0 END AS present,
        (SELECT count(*) FROM latest l WHERE l.grupo = 46 AND l.cfuncao = e.cfuncao AND l.matricula = e.matricula) AS no_shows
    FROM engaged e
)
SELECT * FROM audited WHERE (present = 1) = (no_shows > 0)
