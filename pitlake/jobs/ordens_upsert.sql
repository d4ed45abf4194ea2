SELECT * EXCLUDE (enviado_em)
FROM (FROM {{clean_ordens}} UNION ALL BY NAME FROM {{valid_messages}})
QUALIFY row_number() OVER (PARTITION BY ordem_id ORDER BY enviado_em DESC NULLS LAST, envio_id DESC) = 1
