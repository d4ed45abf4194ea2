WITH daily AS (
    SELECT data_entrada, sum(cents) AS cents FROM {{priced_orders}} WHERE concluded GROUP BY ALL
),
calendar AS (
    SELECT unnest(generate_series(min(data_entrada) + 56, max(data_entrada), INTERVAL 1 DAY))::DATE AS day
    FROM daily
),
usual AS (
    SELECT day, avg(coalesce(cents, 0)) AS mean, stddev_samp(coalesce(cents, 0)) AS deviation
    FROM (SELECT day, unnest(range(7, 57, 7))::INTEGER AS back FROM calendar)
    LEFT JOIN daily ON data_entrada = day - back
    GROUP BY day
)
SELECT day AS data_entrada, coalesce(cents, 0) / 100 AS receita_total, mean / 100 AS expected,
       deviation / 100 AS spread,
       CASE WHEN coalesce(cents, 0) - mean > 3 * deviation THEN 'high'
            WHEN mean - coalesce(cents, 0) > 3 * deviation THEN 'low'
            ELSE 'none' END AS anomaly
FROM usual LEFT JOIN daily ON data_entrada = day
