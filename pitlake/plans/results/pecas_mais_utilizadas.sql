SELECT peca_utilizada, count(*) AS total_uso, round(sum(exact_spares), 2)::DOUBLE AS receita_pecas,
       peca_id, nome, categoria, preco_custo, preco_venda, margem_pct
FROM {{priced_orders}} JOIN {{clean_pecas}} ON peca_id = peca_utilizada
GROUP BY ALL
ORDER BY total_uso DESC, receita_pecas DESC NULLS LAST, peca_id
LIMIT 20
