SELECT person_id, count(DISTINCT cliente_id) AS records_used, count(*) AS total_visitas,
       sum(cents) / 100 AS gasto_total,
       min(data_entrada) AS primeira_visita, max(data_entrada) AS ultima_visita
FROM {{priced_orders}} JOIN {{customer_identity_groups}} USING (cliente_id)
WHERE concluded
GROUP BY person_id
ORDER BY total_visitas DESC, gasto_total DESC, person_id
LIMIT 20
