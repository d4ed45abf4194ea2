SELECT peca_utilizada AS peca, count(*) AS total_uso,
       round(sum(exact_spares), 2)::DOUBLE AS receita_pecas
FROM {{priced_orders}}
WHERE reads_concluded AND peca_utilizada IS NOT NULL
GROUP BY peca
ORDER BY total_uso DESC, receita_pecas DESC NULLS LAST, peca
LIMIT 20
