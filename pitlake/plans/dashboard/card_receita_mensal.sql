SELECT ano, mes, sum(cents) / 100 AS receita_total, count(*) AS total_ordens,
       round(sum(cents) / count(*)) / 100 AS ticket_medio
FROM {{priced_orders}}
WHERE reads_concluded
GROUP BY ano, mes
ORDER BY ano, mes
