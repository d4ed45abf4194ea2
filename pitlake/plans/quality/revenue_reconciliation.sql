SELECT ano, mes,
       sum(if(reads_concluded, cents, 0)) / 100 AS dashboard_revenue,
       sum(if(concluded, cents, 0)) / 100 AS report_revenue,
       sum(if(reads_concluded AND NOT concluded, cents, 0)) / 100 AS spelling_gap,
       count(*) FILTER (reads_concluded AND NOT concluded) AS spelling_orders,
       sum(if(concluded AND nome IS NULL, cents, 0)) / 100 AS unregistered_revenue
FROM {{priced_orders}} LEFT JOIN {{clean_clientes}} USING (cliente_id)
GROUP BY ano, mes
