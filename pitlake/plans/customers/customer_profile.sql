WITH priced AS {{priced_orders}},
visits AS (
    SELECT *,
           data_entrada - lag(data_entrada) OVER (PARTITION BY cliente_id ORDER BY data_entrada) AS gap,
           count(servico) OVER (PARTITION BY cliente_id, servico) AS times
    FROM priced
    WHERE concluded
)
SELECT cliente_id, nome, count(ordem_id) AS total_visitas, coalesce(sum(cents), 0) / 100 AS gasto_total,
       min(data_entrada) AS primeira_visita, max(data_entrada) AS ultima_visita,
       ((SELECT max(data_entrada) FROM priced) - max(data_entrada))::INTEGER AS days_since_visit,
       max(nullif(gap, 0))::INTEGER AS longest_gap_days,
       first(servico ORDER BY times DESC, servico) AS favourite_service
FROM {{clean_clientes}} LEFT JOIN visits USING (cliente_id)
GROUP BY cliente_id, nome
