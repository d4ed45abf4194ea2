SELECT *
FROM (SELECT nullif(COLUMNS(*), '') FROM pecas)
WHERE peca_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY peca_id
    ORDER BY nome NULLS FIRST, categoria NULLS FIRST, fornecedor NULLS FIRST,
             preco_custo NULLS FIRST, preco_venda NULLS FIRST, estoque_atual NULLS FIRST
) = 1
