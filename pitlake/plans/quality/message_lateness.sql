WITH delays AS (
    SELECT enviado_em, epoch(max(enviado_em) OVER (ORDER BY envio_id) - enviado_em) / 3600 AS hours
    FROM (SELECT DISTINCT envio_id, enviado_em FROM ordens_envios)
)
SELECT enviado_em::DATE AS sent_on, count(*) AS messages,
       count(*) FILTER (hours > 1) AS over_an_hour,
       count(*) FILTER (hours > 24) AS over_a_day,
       count(*) FILTER (hours > 168) AS over_a_week,
       max(hours) AS max_hours
FROM delays
GROUP BY ALL
