-- Round-1 members of list 1 from queue number 2000 on.
SELECT row_number() OVER (ORDER BY numero, matricula) AS vaga, matricula, numero
FROM cambios
WHERE cambio = 1 AND chamada = 1 AND numero >= 2000
