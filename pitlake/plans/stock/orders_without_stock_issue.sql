WITH issued AS (SELECT DISTINCT peca_id, data FROM {{clean_estoque}} WHERE quantidade_signed < 0)
SELECT ordem_id, peca_utilizada, mecanico, data_entrada, data_saida, valor_peca
FROM {{priced_orders}}
ANTI JOIN issued ON peca_id = peca_utilizada AND data BETWEEN data_entrada AND data_saida
WHERE concluded AND peca_utilizada IS NOT NULL
