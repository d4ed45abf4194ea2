SELECT cliente_id, count(*) AS total_visitas, sum(cents) / 100 AS gasto_total,
       min(data_entrada) AS primeira_visita, max(data_entrada) AS ultima_visita
FROM {{priced_orders}}
WHERE reads_concluded
GROUP BY cliente_id
ORDER BY total_visitas DESC, gasto_total DESC, cliente_id
LIMIT 20
