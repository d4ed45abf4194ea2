SELECT servico, total_ordens, receita_total,
       receita_total / (SELECT nullif(round(fsum(receita_total), 2), 0) FROM {{receita_mensal}})
           AS revenue_share,
       all_orders
FROM {{receita_por_servico}}
JOIN (SELECT servico, count(*) AS all_orders FROM {{clean_ordens}} GROUP BY servico) USING (servico)
WHERE servico <> ''
