SELECT pagamento, count(*) AS total_ordens, sum(cents) / 100 AS receita_total
FROM {{priced_orders}}
WHERE reads_concluded
GROUP BY pagamento
ORDER BY total_ordens DESC, pagamento NULLS FIRST
