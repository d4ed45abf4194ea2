WITH last_of_day AS (
    SELECT * FROM {{clean_estoque}}
    WHERE tipo = 'Entrada' AND data IS NOT NULL
    QUALIFY mov_id = max(mov_id) OVER (PARTITION BY peca_id, data)
)
SELECT ordem_id, peca_utilizada, mov_id, fornecedor, data AS received_on
FROM {{clean_ordens}}
ASOF LEFT JOIN last_of_day ON peca_id = peca_utilizada AND data_entrada >= data
WHERE peca_utilizada IS NOT NULL
