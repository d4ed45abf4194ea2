SELECT peca_id, estoque_atual, coalesce(net, 0) AS balance, estoque_atual - balance AS difference,
       CASE WHEN preco_custo IS NULL THEN 'not_in_catalogue'
            WHEN estoque_atual IS NULL THEN 'no_figure'
            WHEN difference = 0 THEN 'match'
            WHEN difference > 0 THEN 'surplus'
            ELSE 'shortage' END AS verdict
FROM {{clean_pecas}}
FULL JOIN (SELECT peca_id, sum(quantidade_signed)::BIGINT AS net FROM {{clean_estoque}} GROUP BY ALL)
    USING (peca_id)
