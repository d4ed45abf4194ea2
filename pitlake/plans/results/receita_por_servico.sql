SELECT servico, count(*) AS total_ordens, sum(cents) / 100 AS receita_total,
       round(sum(cents) / count(*)) / 100 AS ticket_medio,
       round(10 * sum(dias_servico) / count(*)) / 10 AS media_dias
FROM {{priced_orders}}
WHERE concluded
GROUP BY servico
ORDER BY receita_total DESC, servico NULLS FIRST
