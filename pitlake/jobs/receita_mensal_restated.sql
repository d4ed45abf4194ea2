SELECT ano, mes, count(before) AS orders_before, count(after) AS orders_after,
       coalesce(sum(before), 0) / 100 AS revenue_before, coalesce(sum(after), 0) / 100 AS revenue_after,
       sum(coalesce(after, -before)) / 100 AS revenue_change
FROM (
    SELECT *, round(valor_total * 100)::BIGINT AS before FROM {{clean_ordens}}
    UNION ALL BY NAME
    SELECT *, round(valor_total * 100)::BIGINT AS after FROM {{ordens_upsert}}
)
WHERE status = 'Concluído'
GROUP BY ano, mes
