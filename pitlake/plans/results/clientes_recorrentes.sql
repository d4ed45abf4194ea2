SELECT cliente_id, count(*) AS total_visitas, sum(cents) / 100 AS gasto_total,
       round(sum(cents) / count(*)) / 100 AS ticket_medio,
       min(data_entrada) AS primeira_visita, max(data_entrada) AS ultima_visita,
       nome, cidade, estado, marca_veiculo, modelo_veiculo
FROM {{priced_orders}} JOIN {{clean_clientes}} USING (cliente_id)
WHERE concluded
GROUP BY ALL
ORDER BY total_visitas DESC, gasto_total DESC, cliente_id
LIMIT 20
