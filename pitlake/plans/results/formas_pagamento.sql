SELECT pagamento, count(*) AS total_ordens, sum(cents) / 100 AS receita_total,
       round(sum(cents) / count(*)) / 100 AS ticket_medio
FROM {{priced_orders}}
WHERE concluded
GROUP BY pagamento
ORDER BY total_ordens DESC, pagamento NULLS FIRST
