WITH moved AS {{clean_estoque}},
demand AS (
    SELECT peca_id, sum(quantidade)::BIGINT AS units_90d
    FROM moved
    WHERE quantidade_signed < 0 AND data >= (SELECT max(data) - 89 FROM moved)
    GROUP BY peca_id
),
waiting AS (
    SELECT peca_utilizada AS peca_id, count(*) AS n
    FROM {{clean_ordens}}
    WHERE status = 'Aguardando peça'
    GROUP BY ALL
)
SELECT peca_id, fornecedor, greatest(coalesce(estoque_atual, 0), 0) AS on_hand, units_90d,
       90 * on_hand::BIGINT / units_90d AS days_of_cover, (units_90d + 2) // 3 - on_hand AS reorder_units,
       coalesce(n, 0) AS waiting_orders
FROM {{clean_pecas}} JOIN demand USING (peca_id) LEFT JOIN waiting USING (peca_id)
WHERE 3 * on_hand::BIGINT < units_90d
