WITH aged AS (
    SELECT *, max(data_entrada) OVER () AS today, max(data_entrada) OVER () - data_entrada AS age
    FROM {{priced_orders}}
)
SELECT status,
       CASE WHEN age <= 7 THEN '0-7' WHEN age <= 30 THEN '8-30' WHEN age <= 90 THEN '31-90'
            WHEN age <= 365 THEN '91-365' ELSE '366+' END AS age_band,
       count(*) AS total_ordens, count(*) FILTER (data_saida < today) AS overdue_orders,
       count(DISTINCT cliente_id) AS customers, sum(cents) / 100 AS open_value
FROM aged
WHERE status IN ('Em andamento', 'Aguardando peça')
GROUP BY ALL
