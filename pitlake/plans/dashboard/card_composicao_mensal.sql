SELECT ano, mes, round(sum(exact_labour), 2)::DOUBLE AS receita_servicos,
       round(sum(coalesce(exact_spares, 0)), 2)::DOUBLE AS receita_pecas
FROM {{priced_orders}}
WHERE reads_concluded
GROUP BY ano, mes
ORDER BY ano, mes
