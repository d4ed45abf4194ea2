SELECT row_number() OVER (ORDER BY count(*) DESC, sum(cents) DESC, cliente_id)::INTEGER AS line_no,
       cliente_id, count(*) AS total_visitas, sum(cents) / 100 AS gasto_total,
       min(data_entrada) AS primeira_visita, max(data_entrada) AS ultima_visita
FROM {{priced_orders}}
WHERE concluded AND ano = 2025 AND mecanico = 'Zefirão Quintalvo'
GROUP BY cliente_id
ORDER BY line_no
LIMIT 20
