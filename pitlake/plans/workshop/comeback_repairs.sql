WITH priced AS {{priced_orders}},
arrivals AS (
    SELECT cliente_id, servico, data_entrada AS day, min(ordem_id) AS first_id FROM priced GROUP BY ALL
),
watched AS (
    SELECT *, data_saida + gap AS day
    FROM (SELECT *, unnest(range(1, 31))::INTEGER AS gap FROM priced WHERE concluded)
)
SELECT ordem_id, cliente_id, servico, mecanico, arg_min(first_id, gap) AS comeback_id,
       min(gap) AS days_between
FROM watched JOIN arrivals USING (cliente_id, servico, day)
GROUP BY ALL
