WITH priced AS {{priced_orders}},
calendar AS (
    SELECT unnest(generate_series(min(data_entrada), max(data_entrada), INTERVAL 1 DAY))::DATE
        AS data_entrada
    FROM priced
),
daily AS (
    SELECT data_entrada, count(ordem_id) AS total_ordens,
           count(*) FILTER (reads_concluded) AS ordens_concluidas,
           sum(if(reads_concluded, cents, 0)) AS cents
    FROM calendar LEFT JOIN priced USING (data_entrada)
    GROUP BY data_entrada
)
SELECT * EXCLUDE (cents), cents / 100 AS receita_concluida,
       sum(cents) OVER (ORDER BY data_entrada ROWS 6 PRECEDING) / 100 AS revenue_7d,
       sum(cents) OVER (ORDER BY data_entrada ROWS 27 PRECEDING) / 100 AS revenue_28d
FROM daily
