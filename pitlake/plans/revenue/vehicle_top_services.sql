SELECT marca_veiculo, modelo_veiculo,
       row_number() OVER (
           PARTITION BY marca_veiculo, modelo_veiculo ORDER BY count(*) DESC, servico
       )::INTEGER AS place,
       servico, count(*) AS total_ordens, avg(cents) / 100 AS mean_ticket,
       avg(ano - ano_veiculo) AS mean_vehicle_age
FROM {{priced_orders}} JOIN {{clean_clientes}} USING (cliente_id)
WHERE concluded AND marca_veiculo IS NOT NULL AND modelo_veiculo IS NOT NULL AND servico IS NOT NULL
GROUP BY marca_veiculo, modelo_veiculo, servico
QUALIFY place <= 3
