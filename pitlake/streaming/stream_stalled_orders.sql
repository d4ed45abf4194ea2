SELECT *
FROM (
    SELECT envio_id, ordem_id, status, enviado_em AS silent_since,
           lead(enviado_em) OVER (PARTITION BY ordem_id ORDER BY enviado_em, envio_id) AS resumed_at
    FROM {{valid_messages}}
)
WHERE status IN ('Em andamento', 'Aguardando peça')
  AND coalesce(resumed_at, (SELECT max(enviado_em) FROM ordens_envios)) > silent_since + INTERVAL 72 HOUR
