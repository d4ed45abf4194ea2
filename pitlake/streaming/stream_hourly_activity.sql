SELECT date_trunc('hour', delivered.enviado_em) AS hour_start, count(*) AS deliveries,
       count(DISTINCT envio_id) AS messages,
       count(DISTINCT envio_id) FILTER (valid.ordem_id IS NULL) AS invalid_messages,
       count(DISTINCT envio_id) FILTER (valid.status ILIKE 'concl%') AS concluded_messages
FROM ordens_envios delivered LEFT JOIN {{valid_messages}} valid USING (envio_id)
GROUP BY hour_start
