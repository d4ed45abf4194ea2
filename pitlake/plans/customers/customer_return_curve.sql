WITH orders AS {{clean_ordens}},
visits AS (
    SELECT data_entrada, lead(data_entrada) OVER (PARTITION BY cliente_id ORDER BY data_entrada) AS back
    FROM (SELECT DISTINCT cliente_id, data_entrada FROM orders WHERE status = 'Concluído')
),
waits AS (
    SELECT year(data_entrada)::INTEGER AS ano,
           ((coalesce(back, (SELECT max(data_entrada) FROM orders)) - data_entrada + 6) // 7)::INTEGER
               AS week,
           back
    FROM visits
),
weeks AS (
    SELECT ano, week, count(back) AS returned,
           (sum(count(*)) OVER (PARTITION BY ano ORDER BY week DESC))::BIGINT AS waiting
    FROM waits
    GROUP BY ano, week
)
SELECT ano, week, waiting, returned,
       1 - product(1 - returned / waiting) OVER (PARTITION BY ano ORDER BY week) AS returned_share
FROM weeks
