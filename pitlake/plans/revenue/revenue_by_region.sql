SELECT CASE grouping(estado, cidade) WHEN 0 THEN 'city' WHEN 1 THEN 'state' ELSE 'total' END AS scope,
       estado, cidade, count(DISTINCT cliente_id) AS customers, count(*) AS total_ordens,
       sum(cents) / 100 AS receita_total
FROM {{priced_orders}} JOIN {{clean_clientes}} USING (cliente_id)
WHERE concluded
GROUP BY ROLLUP (estado, cidade)
HAVING count(*) > 0
