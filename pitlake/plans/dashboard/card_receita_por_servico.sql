SELECT servico, count(*) AS total_ordens, sum(cents) / 100 AS receita_total,
       round(sum(cents) / count(*)) / 100 AS ticket_medio
FROM {{priced_orders}}
WHERE reads_concluded
GROUP BY servico
ORDER BY receita_total DESC, servico NULLS FIRST
LIMIT 20
