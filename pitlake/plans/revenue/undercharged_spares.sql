SELECT mecanico, ano, count(*) AS orders_with_spare,
       count(*) - count(valor_peca) AS unknown_charges,
       count(*) FILTER (loss > 0) AS undercharged_orders,
       round(coalesce(sum(loss) FILTER (loss > 0), 0), 2)::DOUBLE AS shortfall
FROM (
    SELECT *, preco_custo::VARCHAR::DECIMAL(24, 9) - exact_spares AS loss
    FROM {{priced_orders}} JOIN {{clean_pecas}} ON peca_id = peca_utilizada
    WHERE concluded
)
GROUP BY ALL
