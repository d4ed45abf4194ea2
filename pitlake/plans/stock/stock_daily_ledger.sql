SELECT peca_id, data,
       sum(if(quantidade_signed > 0, quantidade, 0))::BIGINT AS units_in,
       sum(if(quantidade_signed < 0, quantidade, 0))::BIGINT AS units_out,
       (sum(sum(quantidade_signed)) OVER (PARTITION BY peca_id ORDER BY data))::BIGINT AS balance
FROM {{clean_estoque}}
WHERE data IS NOT NULL
GROUP BY peca_id, data
