-- Each valid order message once.
WITH candidates AS (
    SELECT DISTINCT envio_id, enviado_em, nullif(COLUMNS(* EXCLUDE (envio_id, enviado_em)), '')
    FROM ordens_envios
)
SELECT * FROM {{valid_orders}}
