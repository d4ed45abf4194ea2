WITH newest AS (
    SELECT * FROM {{valid_messages}}
    QUALIFY row_number() OVER (PARTITION BY ordem_id ORDER BY enviado_em DESC, envio_id DESC) = 1
)
SELECT data_entrada, estado, count(*) AS total_ordens,
       sum(round(valor_total * 100)::BIGINT) / 100 AS receita_total
FROM newest LEFT JOIN {{clean_clientes}} USING (cliente_id)
WHERE status ILIKE 'concl%'
GROUP BY data_entrada, estado
