WITH versions AS (
    SELECT envio_id, ordem_id, enviado_em, coalesce(status = 'Concluído', false) AS concluded,
           if(status = 'Concluído', round(valor_total * 100)::BIGINT, 0) AS cents,
           [ordem_id, cliente_id, mecanico, servico, valor_servico::VARCHAR, peca_utilizada,
            if(valor_peca = 0, '0', valor_peca::VARCHAR), data_entrada::VARCHAR, data_saida::VARCHAR,
            status, pagamento] AS cells
    FROM (FROM {{clean_ordens}} UNION ALL BY NAME FROM {{valid_messages}})
),
steps AS (
    SELECT *, lag(versions) OVER (PARTITION BY ordem_id ORDER BY enviado_em NULLS FIRST, envio_id) AS was
    FROM versions
)
SELECT envio_id, ordem_id, enviado_em, if(was IS NULL, 'insert', 'update') AS change_type,
       if(was IS NULL, NULL, array_to_string(
           list_filter(names, lambda name, nth: cells[nth] IS DISTINCT FROM was.cells[nth]), ','
       )) AS changed_columns,
       coalesce(was.concluded, false) AS was_concluded,
       (cents - coalesce(was.cents, 0)) / 100 AS revenue_change
FROM steps, {{raw_headers}}
WHERE entity = 'ordens' AND envio_id IS NOT NULL AND cells IS DISTINCT FROM was.cells
