SELECT peca_id, count(*) AS movements,
       sum(if(quantidade_signed > 0, quantidade, 0))::BIGINT AS units_in,
       sum(if(quantidade_signed < 0, quantidade, 0))::BIGINT AS units_out,
       sum(quantidade_signed)::BIGINT AS balance, max(data) AS last_movement
FROM {{clean_estoque}}
GROUP BY peca_id
