WITH chosen AS {{dedup_pecas}},
texts AS (SELECT unnest([preco_custo, preco_venda, estoque_atual]) AS text FROM chosen),
parsed AS (
    SELECT *, (try_cast(number::VARCHAR AS DECIMAL(24, 9)) * 1000000000)::HUGEINT AS billionths
    FROM {{parsed_texts}}
)
SELECT peca_id, trim(nome, ' ') AS nome, trim(categoria, ' ') AS categoria, fornecedor,
       cost.number AS preco_custo, price.number AS preco_venda, stock.whole AS estoque_atual,
       ((20000 * (price.billionths - cost.billionths) + cost.billionths) // (2 * cost.billionths))
           / 100 AS margem_pct
FROM chosen
JOIN parsed cost ON cost.text = chosen.preco_custo
JOIN parsed price ON price.text = chosen.preco_venda
LEFT JOIN parsed stock ON stock.text = chosen.estoque_atual
WHERE cost.number > 0 AND price.number >= cost.number
