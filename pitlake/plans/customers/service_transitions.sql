WITH steps AS (
    SELECT servico AS from_service, lead(servico) OVER history AS to_service,
           lead(data_entrada) OVER history - data_entrada AS gap
    FROM {{priced_orders}}
    WHERE concluded AND servico IS NOT NULL
    WINDOW history AS (PARTITION BY cliente_id ORDER BY data_entrada, ordem_id)
)
SELECT from_service, to_service, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY from_service) AS probability, avg(gap) AS mean_days
FROM steps
WHERE to_service IS NOT NULL
GROUP BY from_service, to_service
