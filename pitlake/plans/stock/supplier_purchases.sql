WITH deliveries AS (
    SELECT moved.*, preco_custo, preco_venda,
           count(DISTINCT moved.fornecedor) OVER (PARTITION BY peca_id, ano) AS suppliers
    FROM {{clean_estoque}} moved JOIN {{clean_pecas}} USING (peca_id)
    WHERE tipo = 'Entrada' AND moved.fornecedor IS NOT NULL AND data IS NOT NULL
)
SELECT fornecedor, ano, count(*) AS receipts, sum(quantidade)::BIGINT AS units,
       sum(quantidade * preco_custo) AS cost,
       sum(quantidade * (preco_venda - preco_custo)) AS list_margin,
       count(DISTINCT peca_id) AS spares,
       count(DISTINCT peca_id) FILTER (suppliers = 1) AS sole_source_spares
FROM deliveries
GROUP BY fornecedor, ano
