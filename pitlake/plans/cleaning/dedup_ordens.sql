SELECT *
FROM (SELECT nullif(COLUMNS(*), '') FROM ordens)
WHERE ordem_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY ordem_id
    ORDER BY cliente_id NULLS FIRST, mecanico NULLS FIRST, servico NULLS FIRST,
             valor_servico NULLS FIRST, peca_utilizada NULLS FIRST, valor_peca NULLS FIRST,
             data_entrada NULLS FIRST, data_saida NULLS FIRST, status NULLS FIRST,
             pagamento NULLS FIRST
) = 1
