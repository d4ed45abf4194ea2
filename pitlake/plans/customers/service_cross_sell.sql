WITH holdings AS (
    SELECT *, count(*) OVER (PARTITION BY servico) AS buyers, count(DISTINCT cliente_id) OVER () AS everyone
    FROM (SELECT DISTINCT cliente_id, servico FROM {{priced_orders}} WHERE concluded AND servico IS NOT NULL)
)
SELECT a.servico AS service_a, b.servico AS service_b, count(*) AS customers_both,
       count(*) / a.buyers AS confidence, count(*) * a.everyone / a.buyers / b.buyers AS lift
FROM holdings a JOIN holdings b ON a.cliente_id = b.cliente_id AND a.servico <> b.servico
GROUP BY a.servico, b.servico, a.buyers, b.buyers, a.everyone
