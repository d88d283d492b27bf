-- Slots and hours per worker and report month (a month ends at 00:00 of its last day).
SELECT matricula, CAST(year(calculado) AS INT) AS ano, CAST(month(calculado) AS INT) AS mes,
       count(*) AS slots, 6 * count(*) AS horas
FROM reqfuncao
WHERE matricula IS NOT NULL AND calculado IS NOT NULL
  AND calculado <= CAST(last_day(CAST(calculado AS DATE)) AS TIMESTAMP)
GROUP BY ALL
