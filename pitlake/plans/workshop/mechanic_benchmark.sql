SELECT mecanico, servico, count(*) AS total_ordens, avg(cents) / 100 AS mean_ticket,
       avg(dias_servico) AS mean_days, median(dias_servico::DOUBLE) AS median_days,
       sum(sum(cents)) OVER peers / sum(count(*)) OVER peers / 100 AS peer_ticket,
       sum(sum(dias_servico)) OVER peers / sum(count(*)) OVER peers AS peer_days
FROM {{priced_orders}}
WHERE concluded AND mecanico IS NOT NULL AND servico IS NOT NULL
GROUP BY mecanico, servico
WINDOW peers AS (
    PARTITION BY servico ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
)
