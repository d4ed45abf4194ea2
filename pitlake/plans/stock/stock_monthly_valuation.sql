WITH moved AS (
    SELECT * FROM {{clean_estoque}} JOIN {{clean_pecas}} USING (peca_id) WHERE data IS NOT NULL
),
months AS (
    SELECT last_day(unnest(generate_series(date_trunc('month', min(data)), max(data), INTERVAL 1 MONTH)))
        AS month_end
    FROM moved
),
balances AS (
    SELECT categoria, month_end, peca_id, preco_custo,
           sum(if(data <= month_end, quantidade_signed, 0)) AS balance
    FROM moved, months
    GROUP BY ALL
)
SELECT categoria, year(month_end)::INTEGER AS ano, month(month_end)::INTEGER AS mes,
       count(*) FILTER (balance > 0) AS spares_in_stock, sum(greatest(balance, 0))::BIGINT AS units,
       sum(greatest(balance, 0) * preco_custo) AS stock_value
FROM balances
GROUP BY ALL
