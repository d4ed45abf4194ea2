WITH days AS (
    SELECT *, min(data) FILTER (balance > 0) OVER (PARTITION BY peca_id ORDER BY data DESC) AS restocked_on
    FROM {{stock_daily_ledger}}
)
SELECT peca_id, min(data) AS out_from, restocked_on, (restocked_on - min(data))::INTEGER AS days_out,
       min(balance) AS lowest_balance
FROM days
WHERE balance <= 0
GROUP BY peca_id, restocked_on
