WITH orders AS {{clean_ordens}}
SELECT "filter", choice, count(*) AS total_ordens,
       min(data_entrada) AS first_day, max(data_entrada) AS last_day
FROM (
    SELECT 'mechanic' AS "filter", mecanico AS choice, data_entrada FROM orders
    UNION ALL
    SELECT 'status', status, data_entrada FROM orders
)
WHERE choice IS NOT NULL
GROUP BY ALL
