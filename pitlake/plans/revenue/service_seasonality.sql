WITH sold AS (SELECT * FROM {{priced_orders}} WHERE concluded AND servico IS NOT NULL)
SELECT servico, mes, count(ordem_id) AS total_ordens, coalesce(sum(cents), 0) / 100 AS receita_total,
       12 * count(ordem_id) / sum(count(ordem_id)) OVER (PARTITION BY servico) AS seasonal_index,
       row_number() OVER (PARTITION BY servico ORDER BY count(ordem_id) DESC, mes) = 1 AS is_peak
FROM (SELECT servico, unnest(range(1, 13))::INTEGER AS mes FROM (SELECT DISTINCT servico FROM sold))
LEFT JOIN sold USING (servico, mes)
GROUP BY servico, mes
