SELECT date_trunc('month', data_saida)::DATE AS month_start,
       sum(if(pagamento = 'Dinheiro', cents, 0)) / 100 AS dinheiro,
       sum(if(pagamento = 'Cartão débito', cents, 0)) / 100 AS debito,
       sum(if(pagamento = 'Cartão crédito', cents, 0)) / 100 AS credito,
       sum(if(pagamento = 'Pix', cents, 0)) / 100 AS pix,
       sum(if(pagamento IN ('Dinheiro', 'Cartão débito', 'Cartão crédito', 'Pix'), 0, cents)) / 100
           AS outros,
       sum(cents) / 100 AS receita_total
FROM {{priced_orders}}
WHERE concluded
GROUP BY month_start
