WITH stays AS (
    SELECT * FROM {{clean_ordens}} WHERE mecanico IS NOT NULL AND status IS DISTINCT FROM 'Cancelado'
),
daily AS (
    SELECT mecanico, data_entrada + nth::INTEGER AS day, count(*) AS in_hand,
           count(*) FILTER (nth = 0) AS arrivals
    FROM (SELECT mecanico, data_entrada, unnest(range(dias_servico + 1)) AS nth FROM stays)
    GROUP BY ALL
)
SELECT mecanico, sum(arrivals)::BIGINT AS total_ordens, max(in_hand) AS peak_orders,
       arg_min(day, (-in_hand, day)) AS first_peak_day, count(*) AS busy_days
FROM daily
GROUP BY mecanico
