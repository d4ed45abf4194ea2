WITH moved AS {{clean_estoque}},
issued AS (
    SELECT peca_id, max(data) AS last_issue FROM moved WHERE quantidade_signed < 0 GROUP BY peca_id
)
SELECT peca_id, categoria, fornecedor, estoque_atual AS on_hand,
       estoque_atual * preco_custo AS stock_value, last_issue,
       ((SELECT max(data) FROM moved) - last_issue)::INTEGER AS idle_days
FROM {{clean_pecas}} LEFT JOIN issued USING (peca_id)
WHERE estoque_atual > 0
  AND (last_issue IS NULL OR last_issue <= (SELECT max(data) - 365 FROM moved))
