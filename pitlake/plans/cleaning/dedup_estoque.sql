SELECT *
FROM (SELECT nullif(COLUMNS(*), '') FROM estoque)
WHERE mov_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY mov_id
    ORDER BY peca_id NULLS FIRST, tipo NULLS FIRST, quantidade NULLS FIRST,
             fornecedor NULLS FIRST, data NULLS FIRST, responsavel NULLS FIRST
) = 1
