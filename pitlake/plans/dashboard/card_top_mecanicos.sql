SELECT mecanico, count(*) AS total_ordens, sum(cents) / 100 AS receita_total,
       round(sum(cents) / count(*)) / 100 AS ticket_medio
FROM {{priced_orders}}
WHERE reads_concluded
GROUP BY mecanico
ORDER BY receita_total DESC, mecanico NULLS FIRST
LIMIT 10
